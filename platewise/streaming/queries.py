"""Entry points that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.scratch import new_scratch_path
from platewise.sources.tables import Source
from platewise.streaming.deliveries import LatePickups, RunnerShifts
from platewise.streaming.loyalty import MemberPoints
from platewise.streaming.orders import DailyRevenue, HourlyVolume, TrendingExtras


def stream_hourly_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders and pizzas per clock hour from the stream of order lines."""
    return HourlyVolume(
        spark, source, new_scratch_path(spark, "hourly-volume")
    ).catch_up()


def stream_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue per order date, counting order lines once their delivery is confirmed."""
    return DailyRevenue(
        spark, source, new_scratch_path(spark, "daily-revenue")
    ).catch_up()


def stream_trending_extras(spark: SparkSession, source: Source) -> DataFrame:
    """Count portions of each extra topping over seven-day sliding windows."""
    return TrendingExtras(
        spark, source, new_scratch_path(spark, "trending-extras")
    ).catch_up()


def stream_late_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders picked up more than thirty minutes after they were placed."""
    return LatePickups(
        spark, source, new_scratch_path(spark, "late-pickups")
    ).catch_up()


def stream_runner_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionise each runner's pickups into work shifts."""
    return RunnerShifts(
        spark, source, new_scratch_path(spark, "runner-shifts")
    ).catch_up()


def stream_member_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each member's points balance from the stream of purchases."""
    return MemberPoints(
        spark, source, new_scratch_path(spark, "member-points")
    ).catch_up()
