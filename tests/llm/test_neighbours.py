"""Tests for nearest neighbour search against brute force, and for its inner product estimates."""

import math

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm import bit_codes, neighbours, queries
from platewise.llm.neighbours import build_index, measured_recall, nearest_neighbours
from platewise.llm.tables import read_corpus_table
from platewise.llm.vectors import normalise_rows
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

DOUBLE_EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def assert_accurate_neighbours(
    result, vectors: dict[int, list], query_ids: list[int]
) -> None:
    """Assert that scores are exact distances, ranks follow scores and recall@10 is at least 99%."""
    rows, hits = sorted(collect_rows(result)), 0
    assert [row[:2] for row in rows] == [
        (q, n) for q in sorted(query_ids) for n in range(1, 11)
    ]
    for query_id in query_ids:
        exact = {
            n: math.dist(vectors[query_id], vectors[n])
            for n in vectors
            if n != query_id
        }
        actual = [(score, vec_id) for q, _, vec_id, score in rows if q == query_id]
        assert actual == sorted(actual)
        assert all(score == pytest.approx(exact[n], rel=1e-12) for score, n in actual)
        hits += len(
            {n for _, n in actual}
            & set(sorted(exact, key=lambda n: (exact[n], n))[:10])
        )
    assert hits >= 0.99 * len(rows)


def test_sample_embeddings_match_brute_force(spark, large_dir):
    vectors = dict(
        collect_rows(read_corpus_table(spark, large_dir, "embeddings").drop("label"))
    )
    result = queries.embedding_neighbours(spark, large_dir)
    assert result.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert_accurate_neighbours(
        result, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )


def test_recall_drops_without_error_bounds(spark, large_dir):
    embeddings = read_corpus_table(spark, large_dir, "embeddings")
    index = build_index(embeddings, min_bits=64)
    query_df = embeddings.where("vec_id < 100")
    recall_with_bounds = measured_recall(index, query_df)
    assert recall_with_bounds > 0.99
    assert measured_recall(index, query_df, confidence=0.0) < recall_with_bounds


def test_searches_clusters_far_from_origin_across_many_tiles(spark):
    rng = np.random.default_rng(1)
    centres = 50 + 5 * rng.standard_normal((6, 300))
    noise = rng.standard_normal((900, 300)) * rng.random((900, 1))
    points = centres[rng.integers(6, size=900)] + noise
    points[300:600] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = create_df(spark, DOUBLE_EMBEDDING_SCHEMA, list(vectors.items()))
    query_df = embeddings.where("vec_id % 6 = 0")
    result = nearest_neighbours(build_index(embeddings), query_df, block_values=20_000)
    assert_accurate_neighbours(result, vectors, list(range(0, 900, 6)))


def test_handles_ties_few_candidates_invalid_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (3, [4.0, 5.0]),
        (2, [-2.0, -3.0]),
        (-4, [1.0, 1.0]),
    ]
    rows += [(5, [1.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    embeddings = with_conflicting_columns(
        create_df(spark, DOUBLE_EMBEDDING_SCHEMA, rows),
        "id vector code rank score shard dims",
    )
    index = build_index(embeddings)
    query_df = embeddings.where("vec_id IN (1, 5) OR vec_id >= 100")
    assert_same_rows(
        nearest_neighbours(index, query_df), [(1, 1, -4, 0), (1, 2, 2, 5), (1, 3, 3, 5)]
    )

    external_query_df = create_df(
        spark, DOUBLE_EMBEDDING_SCHEMA, [(1, [1.0, 2.0]), (9, [1.0])]
    )
    result = nearest_neighbours(index, external_query_df, k=2, exclude_own_id=False)
    assert_same_rows(result, [(1, 1, -4, 1), (1, 2, 1, 1)])


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = create_df(spark, DOUBLE_EMBEDDING_SCHEMA, [])
    single_row_df = create_df(spark, DOUBLE_EMBEDDING_SCHEMA, [(1, [1.0])])
    assert nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert nearest_neighbours(build_index(single_row_df), empty_df).collect() == []


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    index_vectors = normalise_rows(rng.standard_normal((2000, 100)) + 0.5)
    query_vectors = normalise_rows(np.eye(100)[:50] + 0.05)
    bits = bit_codes.code_bits(100, 64)
    rotated = [
        bit_codes.rotate(rows, bits, seed=0) for rows in (index_vectors, query_vectors)
    ]
    assert rotated[1] @ rotated[0].T == pytest.approx(
        query_vectors @ index_vectors.T, abs=1e-5
    )

    packed, alignment = bit_codes.encode(rotated[0])
    assert packed.shape == (2000, 128 // 8)
    estimates, std_errors = bit_codes.Codes.of(packed, alignment).estimate(rotated[1])
    z_scores = (estimates - query_vectors @ index_vectors.T) / std_errors
    assert abs(z_scores.mean()) < 0.1 and 0.85 < z_scores.std() < 1.05
    assert np.mean(z_scores < -3) < 0.003


def test_error_bounds_prune_most_candidates_before_reranking(spark):
    points = np.random.default_rng(3).standard_normal((8000, 64))
    index = build_index(
        create_df(spark, DOUBLE_EMBEDDING_SCHEMA, list(enumerate(points.tolist())))
    )
    index_batch = pa.concat_batches(index.rows.toArrow().to_batches())
    shard = neighbours._Shard(index_batch, k=10, confidence=3.0, exclude_own_id=True)
    query_indices, _ = shard.contenders(np.arange(20), points[:20], index.quantizer)
    assert len(query_indices) < 0.1 * 20 * len(points)


def test_index_is_searchable_after_write_read_round_trip(spark, tmp_path):
    vectors = dict(
        enumerate((np.random.default_rng(5).standard_normal((80, 12)) + 3).tolist())
    )
    embeddings = create_df(spark, DOUBLE_EMBEDDING_SCHEMA, list(vectors.items()))
    with pytest.raises(FileNotFoundError):
        neighbours.read_index(spark, str(tmp_path))
    neighbours.write_index(build_index(embeddings, min_bits=512, seed=9), str(tmp_path))
    loaded_index = neighbours.read_index(spark, str(tmp_path))
    result = nearest_neighbours(loaded_index, embeddings.where("vec_id < 4"))
    assert_accurate_neighbours(result, vectors, [0, 1, 2, 3])
