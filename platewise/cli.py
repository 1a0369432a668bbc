"""Command-line interface: run a query, publish tables, merge a load or run a streaming job."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from platewise.plans import cleaned_tables
from platewise.plans.balances import PointsBalances
from platewise.plans.ratings_table import RatingsTable
from platewise.plans.reports import (
    ALL_REPORTS,
    DELIVERY_REPORTS,
    LOYALTY_REPORTS,
    publish_reports,
)
from platewise.plans.settlement import DOLLARS_PER_KM, publish_settlement
from platewise.registry import QUERIES
from platewise.sources.merged_table import list_superseded_folders
from platewise.sources.tables import (
    Database,
    InputError,
    check_tables,
    read_incremental_load,
    read_table,
)
from platewise.streaming.deliveries import LatePickups, RunnerShifts
from platewise.streaming.loyalty import MemberPoints
from platewise.streaming.orders import DailyRevenue, HourlyVolume, TrendingExtras

REPORT_SETS = {
    "loyalty": LOYALTY_REPORTS,
    "delivery": DELIVERY_REPORTS,
    "all": ALL_REPORTS,
}
CLEANED_TABLES = {
    "order-lines": cleaned_tables.publish_clean_order_lines,
    "deliveries": cleaned_tables.publish_clean_deliveries,
    "order-facts": cleaned_tables.publish_order_facts,
}
STREAMS = {
    "hourly-volume": HourlyVolume,
    "daily-revenue": DailyRevenue,
    "trending-extras": TrendingExtras,
    "late-pickups": LatePickups,
    "runner-shifts": RunnerShifts,
    "member-points": MemberPoints,
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query and show its first rows, or write the full result to a new folder."""
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the standard reports for one or both businesses."""
    report_set = REPORT_SETS[args.name]
    counts = publish_reports(spark, report_set, args.input, args.output, args.run_id)
    counts.orderBy("report").show(len(report_set.reports), truncate=False)


def _publish_cleaned_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a typed table built from the raw pizza tables."""
    published = CLEANED_TABLES[args.name](spark, args.input, args.output)
    print(f"{published.count()} rows written")


def _rebuild_month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite one month of the order fact table."""
    published = cleaned_tables.rebuild_order_month(
        spark, args.input, args.output, args.month
    )
    print(f"{published.count()} rows written")


def _publish_settlement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the runners' monthly statements and the deliveries to review before paying."""
    published = publish_settlement(spark, args.input, args.output, args.dollars_per_km)
    print(f"{published.count()} rows written")


def _merge_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one load of purchases into the points balances, or of submissions into the ratings."""
    if args.name == "points":
        table = "purchases"
        lookup_table = "menu"
        merge = PointsBalances(spark, args.output).merge_load
    else:
        table = "runner_ratings"
        lookup_table = "runner_orders"
        merge = RatingsTable(spark, args.output).upsert_load
    check_tables(spark, args.input, lookup_table)
    load = read_incremental_load(spark, args.load, table)
    is_new = merge(args.load_id, load, read_table(spark, args.input, lookup_table))
    print(f"load {args.load_id} {'merged' if is_new else 'was merged before'}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a result table as new files arrive in the input tables."""
    job_class = STREAMS[args.name]
    job = job_class(
        spark, args.input, args.output, args.files_per_batch, args.keep_versions
    )
    job.start(args.every).awaitTermination()
    job.read().show()


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a merged or streamed table that only its earlier versions use."""
    for folder in list_superseded_folders(spark, args.table):
        print(folder)


def _parse_database(text: str) -> Database:
    catalog, _, name = text.partition(".")
    if not (catalog and name):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form catalog.database"
        )
    return Database(catalog, name)


def _parse_month(text: str) -> date | None:
    return None if text == "undated" else date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each returns.")

    def add_command(
        name, handler, choices=(), needs_output=True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=list(choices), metavar="NAME", help="%(choices)s"
            )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--input", help="folder that holds the input tables")
        source_group.add_argument(
            "--database",
            dest="input",
            type=_parse_database,
            help="catalog.database that holds them",
        )
        subparser.add_argument(
            "--output", required=needs_output, help="folder to write to"
        )
        return subparser

    add_command("query", _run_query, QUERIES, needs_output=False)
    add_command("clean", _publish_cleaned_table, CLEANED_TABLES)
    publish = add_command("publish", _publish_reports, REPORT_SETS)
    publish.add_argument(
        "--run-id", help="a rerun with the same id skips finished reports"
    )
    rebuild = add_command("rebuild-month", _rebuild_month)
    rebuild.add_argument("month", type=_parse_month, help="yyyy-MM, or 'undated'")
    settle = add_command("settle", _publish_settlement)
    settle.add_argument("--dollars-per-km", type=float, default=DOLLARS_PER_KM)
    merge = add_command("merge", _merge_load, ("points", "ratings"))
    merge.add_argument(
        "--load", required=True, help="Parquet file or folder with the new rows"
    )
    merge.add_argument(
        "--load-id", required=True, help="a load with a known id is skipped"
    )
    stream = add_command("stream", _stream, STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    stream.add_argument(
        "--keep-versions", type=int, help="remove this run's older versions"
    )
    superseded = subparsers.add_parser("superseded", help=_list_superseded.__doc__)
    superseded.add_argument("table", help="the folder that holds the table's _log")
    superseded.set_defaults(run=_list_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all tuning come from the Spark configuration."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    builder = SparkSession.builder.appName(f"platewise {args.command}")
    try:
        args.run(builder.config("spark.ui.enabled", "false").getOrCreate(), args)
    except (InputError, FileExistsError) as error:
        raise SystemExit(f"platewise: {error}") from error
