"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from platewise.sources.schemas import SCHEMAS

Rows = Sequence[tuple]

_ROWS_PER_FILE = 200
_TEXT_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows. Dates, timestamps and decimals may be given as strings."""

    def parse_value(value, field):
        parser = _TEXT_PARSERS.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {
            field.name: parse_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(struct_type, rows), struct_type)


def add_file(data_dir: Path, table_name: str, rows: Rows) -> Path:
    """Write rows as a new Parquet file in the table's directory and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark ignores the underscore-prefixed temp file, so a running stream never sees a partial write.
    pq.write_table(arrow_table(SCHEMAS[table_name], rows), table_dir / "_draft")
    return (table_dir / "_draft").rename(path)


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table, splitting larger ones across files. Omitted tables are empty."""
    for table_name in SCHEMAS:
        rows = tables.get(table_name, [])
        for start in range(0, max(len(rows), 1), _ROWS_PER_FILE):
            add_file(data_dir, table_name, rows[start : start + _ROWS_PER_FILE])
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def nulls_last(row: Iterable) -> tuple:
    """Return a row sort key that puts nulls last and ignores floating-point noise."""
    return tuple(
        (value is None, float(f"{value:.9e}") if isinstance(value, float) else value)
        for value in row
    )


def assert_same_rows(actual: DataFrame | Rows, expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, ignoring order and floating-point noise."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=nulls_last,
    )
    expected_rows = sorted(expected, key=nulls_last)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, int | float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a function call and assert that the block raises it."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
