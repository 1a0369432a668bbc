"""Loyalty points balances table, updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.loyalty.points import STANDARD_SCHEME, PointsScheme, customer_balances
from platewise.sources.merged_table import MergedTable, TableLayout, merge_by_key

_LAYOUT = TableLayout(
    "customer_id bigint, item_count bigint, points decimal(38, 2), last_order_date date",
    merge_by_key(
        ["customer_id"], item_count=F.sum, points=F.sum, last_order_date=F.max
    ),
)


class PointsBalances:
    """Item count, points and last purchase date for each known customer, stored at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, scheme: PointsScheme = STANDARD_SCHEME
    ):
        self._scheme = scheme
        self.table = MergedTable(spark, path, _LAYOUT)

    def merge_load(self, load_id: str, purchases: DataFrame, menu: DataFrame) -> bool:
        """Upsert a load, adding to existing customers' balances and inserting new customers.

        Identical purchase rows are separate items, so a duplicate load can only be detected by its
        ``load_id``. Replaying a load is a no-op and returns ``False``.
        """
        return self.table.merge(
            load_id, customer_balances(purchases, menu, self._scheme)
        )

    def read(self) -> DataFrame:
        """Return the current balances."""
        return self.table.read().withColumn("points", col("points").cast("double"))
