"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import itertools
import math

import numpy as np
import pytest

from platewise.llm import embedding_dedup, queries
from platewise.llm.cap_filters import CapFilters
from platewise.llm.embedding_dedup import embedding_duplicates
from platewise.llm.tables import SCHEMAS, read_corpus_table
from platewise.llm.vectors import normalise_rows
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

DOUBLE_EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (n, deg, components[n], components[n] == n)
        for n, deg in zip(ids.tolist(), degrees)
    ]


def vectors_with_cosine_similarity(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_sample_embeddings_match_brute_force(spark, medium_dir):
    rows = collect_rows(read_corpus_table(spark, medium_dir, "embeddings"))
    result = queries.duplicate_embeddings(spark, medium_dir)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(result, brute_force_dedup(rows))


def test_borderline_pairs_dense_cluster_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalise_rows(rng.standard_normal((300, 48)))
    above_cutoff = vectors_with_cosine_similarity(rng, base[:100], 0.980001)
    below_cutoff = vectors_with_cosine_similarity(rng, base[100:200], 0.979999)
    dense = vectors_with_cosine_similarity(rng, np.repeat(base[:1], 400, axis=0), 0.99)
    vectors = np.vstack(
        [base, 7 * above_cutoff, below_cutoff, dense, dense[:3], [dense[0]] * 200]
    )
    ids = rng.permutation(len(vectors) + 50).tolist()
    rows = [(ids.pop(), vector.tolist(), 1) for vector in vectors]
    rows += [(ids.pop(), vector.tolist(), 2) for vector in dense[:50]]
    expected = brute_force_dedup(rows)
    assert max(n_links for _, n_links, *_ in expected) > 400
    assert_same_rows(
        embedding_duplicates(
            create_df(spark, DOUBLE_EMBEDDING_SCHEMA, rows), block_rows=64
        ),
        expected,
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    map_groups = embedding_dedup.map_groups
    monkeypatch.setattr(
        embedding_dedup,
        "map_groups",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or map_groups(tiles, *args),
    )
    cluster = vectors_with_cosine_similarity(
        np.random.default_rng(4), normalise_rows(np.ones((3000, 32))), 0.9999
    )
    embeddings = create_df(
        spark,
        DOUBLE_EMBEDDING_SCHEMA,
        [(n, vector.tolist(), 1) for n, vector in enumerate(cluster)],
    )
    result = embedding_duplicates(embeddings, block_rows=32)
    assert_same_rows(result, [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)])
    assert tile_row_counts[0] < 10 * 3000


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None)]
    rows += [(22, [1.0, 2.0, 0.0], 1), (23, [-1.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1.0, 2.0], 1)] * 2 + [
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    rows += [(4, [3.0], 1), (5, [0.5], 1), (None, [1.0, 2.0], 1)]
    embeddings = with_conflicting_columns(
        create_df(spark, DOUBLE_EMBEDDING_SCHEMA, rows),
        "id vector space bucket kept copies",
    )
    duplicates = [(n, 2, 1, n == 1) for n in (1, 2, 3)] + [
        (n, 1, 4, n == 4) for n in (4, 5)
    ]
    assert_same_rows(embedding_duplicates(embeddings), singletons + duplicates)


def test_compares_all_vectors_without_label_column(spark):
    embeddings = create_df(
        spark, DOUBLE_EMBEDDING_SCHEMA, [(1, [1.0, 2.0], None), (2, [1.0, 2.1], 5)]
    )
    result = embedding_duplicates(embeddings, label_col=None)
    assert_same_rows(result, [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_table_has_no_duplicates(spark):
    assert (
        embedding_duplicates(create_df(spark, SCHEMAS["embeddings"], [])).collect()
        == []
    )


def test_list_decoding_matches_brute_force_filter_scan():
    filters = CapFilters(words=12, height=0.3, codes=1, seed=0)
    combinations = itertools.product(*filters.codebook(0))
    directions = np.array([np.concatenate(codewords) for codewords in combinations])
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-6)
    points = np.random.default_rng(2).standard_normal((200, directions.shape[1]))
    expected = set(
        zip(*np.nonzero(normalise_rows(points) @ directions.T >= filters.height))
    )
    assert len(expected) > 500
    assert sorted(zip(*filters.decode(points, 0))) == sorted(expected)


@pytest.mark.parametrize("dims", [16, 768])
def test_filters_meet_target_recall_with_few_false_positives(dims):
    rng = np.random.default_rng(3)
    filters = CapFilters.design(10_000, cosine=0.98, recall=0.95)
    vectors = normalise_rows(rng.standard_normal((2000, dims)))
    filter_hits = set(zip(*filters.passed(vectors)))

    def collision_rate(cosine: float) -> float:
        collisions = filter_hits & set(
            zip(*filters.passed(vectors_with_cosine_similarity(rng, vectors, cosine)))
        )
        return len({row for row, _ in collisions}) / len(vectors)

    assert collision_rate(0.98) >= 0.94
    assert collision_rate(0.2) <= 0.005
