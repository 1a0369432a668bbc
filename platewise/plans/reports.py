"""Publishing a business's standing reports as one set of Parquet tables."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, inline
from pyspark.sql.types import StructType

from platewise.delivery import queries as delivery
from platewise.functions.literals import literal_array
from platewise.kitchen import queries as kitchen
from platewise.loyalty import queries as loyalty
from platewise.loyalty.membership import (
    is_first_member_record,
    with_join_dates,
    with_visit_attributes,
)
from platewise.loyalty.points import visit_points
from platewise.orders import queries as orders
from platewise.orders.lines import join_lines_to_deliveries, parsed_deliveries
from platewise.orders.volume import order_statistics
from platewise.plans import summaries
from platewise.sources.files import Folder
from platewise.sources.outputs import publish_table
from platewise.sources.scratch import materialize, scratch_scope
from platewise.sources.tables import (
    Database,
    Prepared,
    Query,
    Source,
    check_tables,
    read_table,
    read_tables,
)

_RUN_ID_FILE = "_RUN_ID"

# Groups of reports, each with the source to run it on.
_Phase = Iterator[tuple[list[Query], Source]]


@dataclass(frozen=True)
class ReportSet:
    """Reports that are published together, each under its function's name, and their inputs."""

    tables: tuple[str, ...]
    reports: tuple[Query, ...]


LOYALTY_REPORTS = ReportSet(
    tables=("purchases", "menu", "members"),
    reports=(
        loyalty.customer_spend,
        loyalty.visit_days,
        loyalty.first_day_items,
        loyalty.first_pick,
        loyalty.top_products,
        loyalty.favourite_products,
        loyalty.first_member_purchase,
        loyalty.last_premember_purchase,
        loyalty.premember_totals,
        loyalty.loyalty_points,
        loyalty.promo_points,
        loyalty.membership_ledger,
        loyalty.ranked_ledger,
    ),
)

# A run reduces the purchases to visits and joins those with the members once. The reports that need
# single items share one join of the visits back to the purchases.
_VISIT_REPORTS = (
    loyalty.customer_spend,
    loyalty.visit_days,
    loyalty.first_pick,
    loyalty.loyalty_points,
)
_MEMBER_VISIT_REPORTS = (
    loyalty.first_member_purchase,
    loyalty.last_premember_purchase,
    loyalty.promo_points,
)
_VISIT_ITEM_REPORTS = (
    loyalty.ranked_ledger,
    loyalty.membership_ledger,
    loyalty.premember_totals,
    loyalty.first_day_items,
)

# These need only the lines that have a delivery record, and a run joins the two once for them all.
_JOINED_LINE_REPORTS = (
    kitchen.ingredient_usage,
    orders.runner_deliveries,
    orders.delivered_by_product,
    orders.change_breakdown,
    orders.both_changes,
    orders.revenue,
    orders.revenue_with_extras,
    delivery.active_runners_by_week,
    delivery.avg_pickup_minutes,
    delivery.avg_customer_distance,
    delivery.runner_success_rate,
)

# Each of these groups needs only a summary of that join.
_REPORTS_BY_PIZZA = (
    orders.delivered_by_product,
    orders.both_changes,
    orders.revenue,
    orders.revenue_with_extras,
)
_REPORTS_BY_RUNNER = (
    orders.runner_deliveries,
    delivery.avg_pickup_minutes,
    delivery.runner_success_rate,
)
_REPORTS_BY_CUSTOMER = (orders.change_breakdown, delivery.avg_customer_distance)

# Each of these groups needs only a summary of all the lines.
_REPORTS_BY_HOUR = (
    orders.pizzas_ordered,
    orders.volume_by_hour,
    orders.volume_by_weekday,
)
_REPORTS_BY_EXCLUSIONS = (kitchen.top_exclusion,)
_REPORTS_BY_EXTRAS = (kitchen.top_extra,)
_REPORTS_BY_ORDER = (orders.unique_orders, orders.largest_order)

DELIVERY_REPORTS = ReportSet(
    tables=(
        "customer_orders",
        "runner_orders",
        "pizza_names",
        "pizza_recipes",
        "pizza_toppings",
    ),
    reports=(
        kitchen.ingredient_lists,
        kitchen.order_item_labels,
        kitchen.standard_ingredients,
        kitchen.top_extra,
        kitchen.top_exclusion,
        orders.pizzas_ordered,
        orders.unique_orders,
        orders.customer_product_mix,
        orders.largest_order,
        orders.volume_by_hour,
        orders.volume_by_weekday,
        delivery.duration_spread,
        delivery.delivery_speed,
        *_JOINED_LINE_REPORTS,
    ),
)

ALL_REPORTS = ReportSet(
    tables=LOYALTY_REPORTS.tables + DELIVERY_REPORTS.tables,
    reports=LOYALTY_REPORTS.reports + DELIVERY_REPORTS.reports,
)


def publish_reports(
    spark: SparkSession,
    report_set: ReportSet,
    source: str | Database,
    output_dir: str,
    run_id: str | None = None,
    concurrency: int = 6,
) -> DataFrame:
    """Write each report to ``output_dir/<report>`` and return the ``row_count`` of each.

    The inputs, in a folder or a catalog's database, are checked before anything is written. A
    report replaces its earlier output, so running again never doubles rows. With a ``run_id``, such
    as the business date, a rerun after a stop skips the reports which that run had finished.

    Up to ``concurrency`` reports run at once, so the last tasks of one do not idle the cluster.
    """
    check_tables(spark, source, *report_set.tables)
    output = Folder(spark, output_dir)

    def marker(report: Query) -> str:
        return f"{report.__name__}/{_RUN_ID_FILE}"

    def publish(report: Query, tables: Source) -> tuple[str, Observation]:
        counter = Observation()
        rows = report(spark, tables).observe(counter, count("*").alias("rows"))
        publish_table(rows, output_dir, report.__name__)
        if run_id is not None:
            output.create_text(marker(report), run_id)
        return report.__name__, counter

    due = [
        r
        for r in report_set.reports
        if run_id is None or output.read_text(marker(r)) != run_id
    ]
    runs = []
    for phase in _plan_phases(spark, source, report_set.tables, due):
        with scratch_scope(), ThreadPoolExecutor(concurrency) as pool:
            runs += [
                pool.submit(inheritable_thread_target(spark)(publish), report, tables)
                for reports, tables in phase
                for report in reports
            ]
    names = [report.__name__ for report in report_set.reports]
    return _row_counts(spark, output_dir, names, dict(run.result() for run in runs))


def _select_reports(due: list[Query], *groups: Sequence[Query]) -> list[Query]:
    return [report for group in groups for report in group if report in due]


def _exclude_reports(due: list[Query], *groups: Sequence[Query]) -> list[Query]:
    return [report for report in due if report not in _select_reports(due, *groups)]


def _plan_phases(
    spark: SparkSession,
    source: str | Database,
    tables: tuple[str, ...],
    due: list[Query],
) -> Iterator[_Phase]:
    """The due reports, divided by the work that they share.

    A phase stores a table only when a group needs it, and its tables go when it ends. The reports
    that need neither the join nor the visits write the most, so they come last.
    """
    on_visits = _select_reports(
        due, _VISIT_REPORTS, _MEMBER_VISIT_REPORTS, _VISIT_ITEM_REPORTS
    )
    if len(on_visits) < 2 or not set(LOYALTY_REPORTS.tables) <= set(tables):
        on_visits = []

    if on_join := _select_reports(due, _JOINED_LINE_REPORTS):
        yield _shared_join_phase(spark, source, on_join)
    if on_visits:
        yield _shared_visits_phase(spark, source, on_visits)
    yield _shared_counts_phase(spark, source, _exclude_reports(due, on_join, on_visits))


def _shared_join_phase(
    spark: SparkSession, source: str | Database, due: list[Query]
) -> _Phase:
    joined = _materialize_joined_lines(spark, source)
    assigned = joined.tables["customer_orders"]
    yield _exclude_reports(
        due, _REPORTS_BY_PIZZA, _REPORTS_BY_RUNNER, _REPORTS_BY_CUSTOMER
    ), joined
    if _select_reports(due, _REPORTS_BY_PIZZA, _REPORTS_BY_RUNNER):
        pizzas, runners = summaries.summarize_by_pizza_and_runner(assigned)
        yield _select_reports(due, _REPORTS_BY_PIZZA), _override_order_lines(
            source, pizzas
        )
        yield _select_reports(due, _REPORTS_BY_RUNNER), _override_order_lines(
            source, runners
        )
    if reports := _select_reports(due, _REPORTS_BY_CUSTOMER):
        yield reports, _override_order_lines(
            source, summaries.summarize_by_customer(assigned)
        )


def _shared_counts_phase(
    spark: SparkSession, source: str | Database, due: list[Query]
) -> _Phase:
    yield _exclude_reports(
        due,
        _REPORTS_BY_HOUR,
        _REPORTS_BY_EXCLUSIONS,
        _REPORTS_BY_EXTRAS,
        _REPORTS_BY_ORDER,
    ), source
    if _select_reports(
        due, _REPORTS_BY_HOUR, _REPORTS_BY_EXCLUSIONS, _REPORTS_BY_EXTRAS
    ):
        lines = read_table(spark, source, "customer_orders")
        hours, exclusions, extras = summaries.summarize_by_hour_and_toppings(lines)
        yield _select_reports(due, _REPORTS_BY_HOUR), _override_order_lines(
            source, hours
        )
        yield _select_reports(due, _REPORTS_BY_EXCLUSIONS), _override_order_lines(
            source, exclusions
        )
        yield _select_reports(due, _REPORTS_BY_EXTRAS), _override_order_lines(
            source, extras
        )
    if reports := _select_reports(due, _REPORTS_BY_ORDER):
        lines = read_table(spark, source, "customer_orders")
        yield reports, _override_order_lines(
            source, materialize(order_statistics(lines))
        )


def _override_order_lines(source: str | Database, summary: DataFrame) -> Prepared:
    return Prepared(source, {"customer_orders": summary, "runner_orders": None})


def _shared_visits_phase(
    spark: SparkSession, source: str | Database, due: list[Query]
) -> _Phase:
    purchases, menu, members = read_tables(
        spark, source, "purchases", "menu", "members"
    )

    def standing_in(rows: DataFrame) -> Prepared:
        return Prepared(source, {"purchases": rows, "members": None})

    visits = materialize(with_join_dates(visit_points(purchases, menu), members))
    yield _select_reports(due, _VISIT_REPORTS), standing_in(
        visits.where(is_first_member_record())
    )
    yield _select_reports(due, _MEMBER_VISIT_REPORTS), standing_in(visits)
    if reports := _select_reports(due, _VISIT_ITEM_REPORTS):
        yield reports, standing_in(
            materialize(with_visit_attributes(purchases, visits))
        )


def _materialize_joined_lines(spark: SparkSession, source: str | Database) -> Prepared:
    """The source with lines that carry their parsed delivery, stored in the shared folder."""
    lines, deliveries = read_tables(spark, source, "customer_orders", "runner_orders")
    assigned = join_lines_to_deliveries(lines, deliveries, parsed_deliveries).drop(
        "order_id"
    )
    return Prepared(
        source, {"customer_orders": materialize(assigned), "runner_orders": None}
    )


def _row_counts(
    spark: SparkSession,
    output_dir: str,
    names: list[str],
    counters: Mapping[str, Observation],
) -> DataFrame:
    """The rows of each report, as counted while it was written or else as found in its files."""

    def row_count(name: str) -> int:
        # Spark sends the count as an event, which it may drop under load, so it is not waited for.
        if name in counters and counters[name]._jo.future().isCompleted():
            return counters[name].get["rows"]
        # With no column to read, Parquet answers from its footers.
        return spark.read.schema(StructType()).parquet(f"{output_dir}/{name}").count()

    counts = [{"report": name, "row_count": row_count(name)} for name in names]
    rows = literal_array(counts, "struct<report: string, row_count: bigint>")
    return spark.range(1, numPartitions=1).select(inline(rows))
