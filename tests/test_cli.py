"""Tests for the command-line interface."""

import pytest

from platewise.cli import main
from platewise.plans.balances import PointsBalances
from platewise.registry import QUERIES
from platewise.sources.tables import register_tables
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    tables = {
        "purchases": [(1, "2021-01-01", 1)],
        "menu": [(1, "tea", 2)],
        "members": [(1, "2021-01-01")],
        "customer_orders": [(1, 1, 1, "", "", "2021-01-01 10:00:00")],
    }
    data_dir = write_tables(tmp_path / "in", tables)

    def run_command(*args: str) -> str:
        main([*args, "--input", data_dir, "--output", f"{tmp_path}/out"])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result(spark, tmp_path, run):
    run("query", "customer_spend")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(1, 2)])


def test_clean_and_rebuild_print_row_counts(run):
    assert run("clean", "order-facts") == "1 rows written\n"
    assert run("rebuild-month", "2021-01") == "1 rows written\n"
    assert run("rebuild-month", "undated") == "0 rows written\n"


def test_merge_is_idempotent_per_load_id(spark, tmp_path, run):
    args = (
        "merge",
        "points",
        "--load",
        f"{tmp_path}/in/purchases.parquet",
        "--load-id",
        "a",
    )
    assert run(*args) == "load a merged\n"
    assert run(*args) == "load a was merged before\n"
    assert PointsBalances(spark, f"{tmp_path}/out").read().first().points == 20


def test_stream_stops_after_processing_available_data(run):
    assert "40.0" in run("stream", "member-points")


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="purchases cannot be read"):
        main(
            [
                "publish",
                "loyalty",
                "--input",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )


def test_query_publish_and_stream_read_from_database(spark, tmp_path, capsys):
    tables = {
        "purchases": [(1, "2021-01-01", 1)],
        "menu": [(1, "tea", 2)],
        "members": [(1, "2021-01-01")],
    }
    database = register_tables(spark, write_tables(tmp_path / "in", tables), *tables)
    source_args = ["--database", f"{database.catalog}.{database.name}"]
    main(["query", "customer_spend", *source_args, "--output", f"{tmp_path}/one"])
    main(["publish", "loyalty", *source_args, "--output", f"{tmp_path}/all"])
    for output_dir in ("one", "all/customer_spend"):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{output_dir}"), [(1, 2)])
    main(["stream", "member-points", *source_args, "--output", f"{tmp_path}/live"])
    assert "40.0" in capsys.readouterr().out


def test_settle_prints_row_count(run):
    assert run("settle", "--dollars-per-km", "0.5") == "0 rows written\n"


def test_superseded_lists_old_version_directories(tmp_path, capsys, run):
    for load_id in "ab":
        run(
            "merge",
            "points",
            "--load",
            f"{tmp_path}/in/purchases.parquet",
            "--load-id",
            load_id,
        )
    main(["superseded", f"{tmp_path}/out"])
    assert capsys.readouterr().out.split() == [
        str(min((tmp_path / "out" / "data").iterdir()))
    ]
