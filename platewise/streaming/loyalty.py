"""Streaming aggregations over restaurant purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.loyalty.points import STANDARD_SCHEME, member_day_points
from platewise.sources.merged_table import TableLayout, merge_by_key
from platewise.streaming.live_table import StreamingTable


class MemberPoints(StreamingTable):
    """Item count and points per member since joining, including the first-week promotion.

    Points are additive, so each micro-batch is scored independently and added to stored balances.
    """

    scheme = STANDARD_SCHEME
    layout = TableLayout(
        "customer_id bigint, item_count bigint, points decimal(38, 2)",
        merge_by_key(["customer_id"], item_count=F.sum, points=F.sum),
    )

    def _events(self) -> DataFrame:
        return self._stream("purchases")

    def _store(self, load_id: str, batch_df: DataFrame) -> bool:
        points = member_day_points(
            batch_df, self._fixed("menu"), self._fixed("members"), self.scheme
        )
        return self.table.merge(load_id, points.fillna(0, ["points"]))

    def read(self) -> DataFrame:
        """Return the current points balances."""
        return super().read().withColumn("points", col("points").cast("double"))
