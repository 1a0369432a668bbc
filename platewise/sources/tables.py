"""Batch and streaming readers for input tables in a directory or catalog.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
"""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from platewise.sources.files import Folder
from platewise.sources.schemas import SCHEMAS
from platewise.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Database:
    """A catalog database containing the input tables under their standard names, in any format."""

    catalog: str
    name: str

    def qualify(self, *table: str) -> str:
        """Return the quoted, fully qualified name of a table, or of the database if omitted."""
        parts = (self.catalog, self.name, *table)
        return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class Prepared:
    """A source that overrides stored tables with the given DataFrames to reuse computation."""

    source: str | Database
    tables: Mapping[str, DataFrame | None]


# Location of the input tables; a string is the path to a data directory.
Source = str | Database | Prepared

Query = Callable[[SparkSession, Source], DataFrame]


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared columns."""
    if isinstance(source, Prepared):
        if name in source.tables:
            return source.tables[name]
        source = source.source
    if isinstance(source, Database):
        return spark.table(source.qualify(name)).select(*SCHEMAS[name].names)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def stream_table(
    spark: SparkSession,
    source: str | Database,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of incoming files."""
    # By default, files a week older than the newest are skipped; raise the limit for late files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if isinstance(source, Database):
        return reader.table(source.qualify(name)).select(*SCHEMAS[name].names)
    reader = reader.schema(SCHEMAS[name])
    if Folder(spark, source).is_file(f"{name}.parquet"):
        # The file source expects a directory and accepts a single file only as a glob.
        return reader.parquet(table_path(source, f"{{{name}}}"))
    return reader.parquet(table_path(source, name))


def check_tables(spark: SparkSession, source: str | Database, *names: str) -> None:
    """Raise ``InputError`` listing all missing tables, missing columns and type mismatches.

    Reading with an explicit schema fills missing columns with nulls, so call this before writing.
    """

    def read_raw(name: str) -> DataFrame:
        if isinstance(source, Database):
            return spark.table(source.qualify(name))
        return _read_with_merged_schema(spark, table_path(source, name))

    if errors := [
        error for name in names for error in _find_schema_errors(read_raw, name)
    ]:
        raise InputError("; ".join(errors))


def read_incremental_load(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an incremental load from ``path`` after validating it against the table's schema."""
    if errors := _find_schema_errors(
        lambda _: _read_with_merged_schema(spark, path), name
    ):
        raise InputError("; ".join(errors))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def register_tables(spark: SparkSession, source: Source, *names: str) -> Source:
    """Register a directory's tables in the session catalog and return their database.

    The tables are external, so no data is copied, and each directory gets its own database. Other
    source types are returned unchanged.
    """
    if isinstance(source, Database | Prepared):
        return source
    path_hash = hashlib.sha256(str(source).encode()).hexdigest()[:16]
    database = Database("spark_catalog", f"platewise_{path_hash}")
    location = new_scratch_path(spark, "database").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database.qualify()} LOCATION '{location}'"
    )
    for name in names:
        table = database.qualify(name)
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(
                table, table_path(source, name), "parquet", SCHEMAS[name]
            )
    return database


def _read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(path)


def _find_schema_errors(read_raw: Callable[[str], DataFrame], name: str) -> list[str]:
    """Return mismatches between a table's stored and declared schemas without scanning rows."""
    try:
        dtypes = read_raw(name).dtypes
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        return [f"{name} cannot be read: {str(cause).splitlines()[0]}"]
    actual_types = {column.lower(): data_type for column, data_type in dtypes}
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    return [
        f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
