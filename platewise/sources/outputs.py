"""Publish plain Parquet tables to an output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.sources.files import Folder


def publish_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``output_dir/name`` and return a DataFrame that reads the written data.

    ``name`` is a table or a single partition such as ``table/column=value``. Only tables published
    by this function are overwritten; any other directory of that name raises ``FileExistsError``.
    """
    output = Folder(rows.sparkSession, output_dir)
    table = name.split("/")[0]
    if not output.exists(f"_published/{table}"):
        if output.exists(table):
            raise FileExistsError(
                f"{output_dir}/{table} exists and was not published by platewise"
            )
        output.write_text(f"_published/{table}", "")

    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(f"{output_dir}/{name}", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/{name}")
