"""Tests for input reading and validation, scratch storage and idempotent table merges."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from platewise.sources import merged_table, scratch, tables
from platewise.sources.files import Folder
from platewise.sources.merged_table import MergedTable, TableLayout, merge_by_key
from tests.support import add_file, assert_same_rows, create_df, stop_at

TOTALS_LAYOUT = TableLayout(
    "key bigint, total bigint", merge_by_key(["key"], total=F.sum)
)


def test_check_tables_reports_all_errors(spark, tmp_path):
    create_df(spark, "product_id bigint, price double", []).write.parquet(
        f"{tmp_path}/menu.parquet"
    )
    (tmp_path / "runners.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    add_file(tmp_path, "members", [])
    with pytest.raises(tables.InputError) as exc_info:
        tables.check_tables(
            spark, str(tmp_path), "purchases", "menu", "members", "runners"
        )
    message = str(exc_info.value)
    assert "purchases cannot be read" in message
    assert "runners cannot be read" in message
    assert "menu.product_name should be string but is missing" in message
    assert "menu.price should be decimal(12,2) but is double" in message
    assert "members" not in message


def test_catalog_tables_reflect_their_source_directory(spark, tmp_path):
    def read_member_ids(data_dir: Path):
        database = tables.register_tables(spark, str(data_dir), "members")
        assert database.catalog == "spark_catalog"
        return tables.read_table(spark, database, "members").select("customer_id")

    add_file(tmp_path / "a", "members", [(1, None)])
    add_file(tmp_path / "b", "members", [(2, None)])
    assert_same_rows(read_member_ids(tmp_path / "a"), [(1,)])
    assert_same_rows(read_member_ids(tmp_path / "b"), [(2,)])
    add_file(tmp_path / "a", "members", [(3, None)])
    assert_same_rows(read_member_ids(tmp_path / "a"), [(1,), (3,)])


def test_materialize_writes_under_scratch_root(spark):
    df = scratch.materialize(spark.range(3))
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in path for path in df.inputFiles())
    assert_same_rows(df, [(0,), (1,), (2,)])


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_scratch_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("log/1", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("log/1", "second")
    assert folder.read_text("log/1") == "first"


@pytest.fixture
def totals(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), TOTALS_LAYOUT)
    assert table.read().collect() == []
    assert table.merge(
        "2021/01 first",
        create_df(spark, TOTALS_LAYOUT.schema, [(1, 1), (1, 1), (25, 5)]),
    )
    return table


def test_merge_upserts_with_snapshot_isolation(spark, tmp_path, totals):
    snapshot_df = totals.read()
    assert totals.merge(
        "second", create_df(spark, TOTALS_LAYOUT.schema, [(1, 10), (-30, 7)])
    )
    assert_same_rows(totals.read(), [(1, 12), (25, 5), (-30, 7)])
    assert_same_rows(snapshot_df, [(1, 2), (25, 5)])
    (superseded_dir,) = merged_table.list_superseded_folders(spark, str(tmp_path))
    assert all(superseded_dir in path for path in snapshot_df.inputFiles())


def test_small_loads_do_not_rewrite_a_large_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITE_BYTES", 0)
    table = MergedTable(spark, str(tmp_path), TOTALS_LAYOUT)
    table.merge("history", spark.range(20_000).selectExpr("id AS key", "1 AS total"))
    initial_files = set(table.read().inputFiles())
    for load_id in range(8):
        table.merge(
            str(load_id), create_df(spark, TOTALS_LAYOUT.schema, [(1, 10), (-1, 1)])
        )

    current_files = set(table.read().inputFiles())
    assert initial_files < current_files
    assert len({Path(path).parent for path in current_files}) <= 5
    assert_same_rows(table.read().where("key <= 1"), [(-1, 8), (0, 1), (1, 81)])


def test_duplicate_and_empty_loads_leave_rows_unchanged(spark, tmp_path, totals):
    assert totals.merge("empty", create_df(spark, TOTALS_LAYOUT.schema, []))
    reopened = MergedTable(spark, str(tmp_path), TOTALS_LAYOUT)
    assert not reopened.merge(
        "2021/01 first", create_df(spark, TOTALS_LAYOUT.schema, [(1, 1)])
    )
    assert_same_rows(reopened.read(), [(1, 2), (25, 5)])


def test_load_interrupted_before_commit_is_applied_once_on_retry(spark, totals):
    load_df = create_df(spark, TOTALS_LAYOUT.schema, [(1, 100)])
    with stop_at(Folder, "create_text"):
        totals.merge("stopped", load_df)
    assert_same_rows(totals.read(), [(1, 2), (25, 5)])
    assert totals.merge("in between", create_df(spark, TOTALS_LAYOUT.schema, [(1, 10)]))
    assert totals.merge("stopped", load_df)
    assert not totals.merge("stopped", load_df)
    assert_same_rows(totals.read(), [(1, 112), (25, 5)])


def test_reopening_table_with_different_schema_raises(spark, tmp_path, totals):
    changed_layout = TableLayout("key bigint, total double", TOTALS_LAYOUT.combine)
    with pytest.raises(ValueError, match="other columns"):
        MergedTable(spark, str(tmp_path), changed_layout).read()


@pytest.mark.parametrize("versions", [1, 2, 3, 64, 1000])
def test_latest_version_lookup_is_logarithmic(monkeypatch, tmp_path, totals, versions):
    log_dir = tmp_path / "_log"
    (first_entry_path,) = log_dir.glob("*.json")
    entry = first_entry_path.read_text()
    # Only the latest log entry needs to be valid; intermediate entries are empty placeholders.
    for version in range(2, versions + 1):
        (log_dir / f"{version:012d}.json").write_text(
            entry if version == versions else ""
        )

    calls, original_exists = [], Folder.exists
    monkeypatch.delattr(Folder, "entries")
    monkeypatch.setattr(
        Folder, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert_same_rows(totals.read(), [(1, 2), (25, 5)])
    assert len(calls) <= 2 * versions.bit_length() + 2


def test_retention_removes_only_old_versions_from_current_writer(
    spark, tmp_path, totals
):
    (previous_writer_dir,) = (tmp_path / "data").iterdir()
    table = MergedTable(spark, str(tmp_path), TOTALS_LAYOUT, keep_versions=2)
    for load_id in range(5):
        previous_df = table.read()
        table.merge(str(load_id), create_df(spark, TOTALS_LAYOUT.schema, [(1, 1)]))

    version_dirs = sorted((tmp_path / "data").iterdir())
    assert [int(path.name.split("-")[0]) for path in version_dirs] == [1, 5, 6]
    assert version_dirs[0] == previous_writer_dir
    assert_same_rows(previous_df, [(1, 6), (25, 5)])
    assert not table.merge("0", create_df(spark, TOTALS_LAYOUT.schema, [(1, 1)]))
    assert_same_rows(table.read(), [(1, 7), (25, 5)])


def test_retention_keeps_old_directory_that_is_still_referenced(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITE_BYTES", 0)
    table = MergedTable(spark, str(tmp_path), TOTALS_LAYOUT, keep_versions=1)
    table.merge("history", spark.range(20_000).selectExpr("id AS key", "1 AS total"))
    for load_id in range(4):
        table.merge(str(load_id), create_df(spark, TOTALS_LAYOUT.schema, [(1, 10)]))
    assert table.read().agg(F.sum("total")).first()[0] == 20_040
    assert merged_table.list_superseded_folders(spark, str(tmp_path)) == []


def test_remove_rejects_unreserved_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).remove("theirs")
    assert (tmp_path / "theirs").exists()
