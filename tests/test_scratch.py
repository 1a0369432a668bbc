"""Tests for cleanup of intermediate tables in the shared scratch directory."""

import pytest

from platewise.sources.files import Folder
from platewise.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_scratch_root,
)


def list_scratch_entries(spark) -> set[str]:
    return set(Folder(spark, get_scratch_root(spark)).entries("."))


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(3))
    initial_entries = list_scratch_entries(spark)
    with scratch_scope():
        outer_df = materialize(unscoped_df.union(unscoped_df))
        with scratch_scope():
            materialize(outer_df)
            assert len(list_scratch_entries(spark) - initial_entries) == 2
        assert len(list_scratch_entries(spark) - initial_entries) == 1
        output_path = new_scratch_path(spark, "output")
        outer_df.write.parquet(output_path)
    assert list_scratch_entries(spark) == initial_entries | {
        output_path.rpartition("/")[2]
    }
    assert (
        materialize(unscoped_df).count(),
        spark.read.parquet(output_path).count(),
    ) == (3, 6)


def test_scratch_scope_cleans_up_on_error(spark):
    initial_entries = list_scratch_entries(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        materialize(spark.range(3))
        raise InterruptedError
    assert list_scratch_entries(spark) == initial_entries
