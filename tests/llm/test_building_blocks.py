"""Tests for the array helpers, their Spark wrappers, and tiling."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platewise.llm import arrays, frames, tiles
from platewise.llm.arrays import Ragged
from tests.llm.support import physical_plan, words_of
from tests.support import assert_same_rows, create_df, collect_rows, settings

few_examples = hypothesis_settings(max_examples=60, deadline=None, database=None)
small_rows = st.lists(st.lists(st.integers(1, 6), max_size=8), max_size=8)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lists(pa.array(rows, pa.list_(pa.uint64())))


@few_examples
@given(small_rows)
def test_ragged_reduce_and_distinct_operate_per_row(rows):
    distinct, counts = make_ragged(rows).distinct()
    assert [row.tolist() for row in distinct] == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]
    assert make_ragged(rows).reduce(np.add).tolist() == [sum(row) for row in rows]
    concatenated = arrays.concat_rowwise([make_ragged(rows), distinct])
    assert concatenated.to_lists().to_pylist() == [
        row + sorted(set(row)) for row in rows
    ]


@few_examples
@given(st.lists(st.text("ab é\t\n\x0b\x1c\u00a0", max_size=12), min_size=1, max_size=6))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    vocabulary, words = arrays.split_words(pa.array(["sliced off", *texts])[1:])
    assert [vocabulary.take(row).to_pylist() for row in words] == list(
        map(words_of, texts)
    )


@few_examples
@given(small_rows, st.integers(1, 5))
def test_window_hashes_are_equal_iff_windows_are_equal(rows, width):
    hashed = make_ragged(rows).with_values(arrays.mix_bits(make_ragged(rows).values))
    hashes = arrays.hash_windows(hashed, width)
    windows = [
        [
            tuple(row[i : i + width])
            for i in range(max(len(row) - width + 1, min(len(row), 1)))
        ]
        for row in rows
    ]
    assert hashes.lengths.tolist() == list(map(len, windows))
    flat = list(itertools.chain(*windows))
    assert (
        len(set(flat)) == len(set(hashes.values)) == len(set(zip(flat, hashes.values)))
    )


@few_examples
@given(st.lists(st.sets(st.integers(1, 12)), max_size=7))
def test_intersection_sizes_count_shared_values(sets):
    counts = tiles.intersection_sizes(make_ragged(list(map(list, sets))))
    for (i, left), (j, right) in itertools.permutations(enumerate(sets), 2):
        assert counts[i, j] == len(left & right)


def test_intersection_sizes_for_sets_too_large_for_one_matrix():
    sets = Ragged.of_lengths(
        np.r_[0:1_500_000, 200_000:1_600_000], [1_500_000, 1_400_000]
    )
    assert tiles.intersection_sizes(sets)[0, 1] == 1_300_000


def test_slice_by_size_respects_limit_except_for_oversized_items():
    assert list(arrays.slice_by_size(np.array([3, 2, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_computed_columns_udf_runs_once_on_slices_of_input_column(spark):
    def compute_sizes(texts: pa.Array):
        return arrays.get_lengths(texts), np.full(len(texts), len(texts))

    df = spark.range(100, numPartitions=1).selectExpr(
        "id", "repeat('x', 968) text", "1 size"
    )
    result = frames.with_computed_columns(
        df, col("text"), compute_sizes, "size long, seen long", 10_000
    )
    filtered = result.where("size > 0 AND seen > 0").select("size", "seen")
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert result.columns == ["id", "text", "size", "seen"]
    assert collect_rows(filtered) == [(968, 10)] * 100


def test_map_groups_reassembles_groups_split_across_batches(spark):
    def sum_ids(group: pa.RecordBatch):
        yield group["a"].to_numpy()[:1], np.array([group["id"].to_numpy().sum()])

    df = spark.range(1000).selectExpr("id", "id % 7 AS a", "id % 2 AS b")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result = collect_rows(
            frames.map_groups(df, ["a", "b"], sum_ids, "a long, total long")
        )
    assert_same_rows(result, collect_rows(df.groupBy("a", "b").sum("id").drop("b")))


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    rng = random.Random(1)
    members = [
        (
            bucket,
            member_id,
            rng.choice([None, 1, 1, 1, 2, 100 + member_id]),
            rng.random() < 0.3,
        )
        for bucket, size in enumerate([1, 2, 5, 150])
        for member_id in range(size)
    ]
    schema = "bucket long, id long, kin long, passive boolean"
    rows_by_tile = defaultdict(list)
    for row in tiles.into_tiles(
        create_df(spark, schema, members), block_rows=16
    ).collect():
        rows_by_tile[row.tile].append(row)
    pair_counts = Counter(
        (left.bucket, min(left.id, right.id), max(left.id, right.id))
        for rows in rows_by_tile.values()
        for left, right in itertools.combinations(rows, 2)
        if left.side == -right.side
    )
    assert set(pair_counts.values()) == {1}
    assert max(map(len, rows_by_tile.values())) <= 3 * 16
    for left, right in itertools.combinations(members, 2):
        can_skip = (left[2] is not None and left[2] == right[2]) or (
            left[3] and right[3]
        )
        assert (
            left[0] != right[0]
            or can_skip
            or (left[0], left[1], right[1]) in pair_counts
        )


def test_tiling_cost_is_linear_for_large_group_with_same_kin_key(spark):
    def count_tile_rows(kin_expr: str) -> int:
        members = spark.range(5000).selectExpr(
            "1L AS bucket", "id", f"{kin_expr} kin", "false passive"
        )
        return tiles.into_tiles(members, block_rows=50).count()

    assert count_tile_rows("7L") == 0
    assert count_tile_rows("if(id = 0, 8L, 7L)") == 4999 + 100
