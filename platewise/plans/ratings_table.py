"""Ratings table, storing one valid rating from 1 to 5 per successful order."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from platewise.delivery.ratings import latest_per_order, validate_submissions
from platewise.sources.merged_table import MergedTable, TableLayout
from platewise.sources.outputs import publish_table
from platewise.sources.schemas import SCHEMAS

_LAYOUT = TableLayout(
    "order_id bigint, rating_id bigint, customer_id bigint, runner_id bigint, rating int, "
    "rated_at timestamp_ntz, remark string",
    latest_per_order,
)


class RatingsTable:
    """Stores ratings at ``path/ratings`` and rejected submissions at ``path/quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.table = MergedTable(spark, f"{path}/ratings", _LAYOUT)

    def upsert_load(
        self, load_id: str, submissions: DataFrame, deliveries: DataFrame
    ) -> bool:
        """Upsert a load's valid submissions by order id, and quarantine the rest with a reason.

        An existing rating is only replaced by a later submission, so loads may arrive out of order.
        Replaying an already merged load is a no-op and returns ``False``.
        """
        if self.table.has_load(load_id):
            return False
        validated = validate_submissions(submissions, deliveries).persist()
        try:
            is_valid = col("reason").isNull()
            # Write the quarantine first so the load can be retried if the job fails before merging.
            partition = f"quarantine/load_id={quote(load_id, safe='')}"
            publish_table(validated.where(~is_valid).distinct(), self._path, partition)
            return self.table.merge(load_id, validated.where(is_valid))
        finally:
            validated.unpersist()

    def read(self) -> DataFrame:
        """Return the current rating for each rated order."""
        return self.table.read()

    def read_quarantine(self) -> DataFrame:
        """Return rejected submissions, deduplicated per load, with ``reason`` and ``load_id``."""
        schema = StructType(list(SCHEMAS["runner_ratings"]))
        schema = schema.add("reason", "string").add("load_id", "string")
        return self._spark.read.schema(schema).parquet(f"{self._path}/quarantine")
