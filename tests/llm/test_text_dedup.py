"""Tests for near-duplicate detection against a brute-force pairwise reference."""

import itertools
import random
import string
from collections import defaultdict

import pyarrow as pa
import pytest

from platewise.llm import queries, shingles, text_dedup
from platewise.llm.chosen_path import ChosenPathConfig
from platewise.llm.tables import read_corpus_table
from platewise.llm.text_dedup import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df, collect_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None) -> set[tuple]:
    words = words_of((text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    pairs = {pair for ids in posting_lists for pair in itertools.combinations(ids, 2)}
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    ]


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    documents = read_corpus_table(spark, medium_dir, "documents")
    texts = dict(collect_rows(documents.select("doc_id", "text")))
    result = queries.duplicate_documents(spark, medium_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(result, brute_force_dedup(texts))


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    texts = []
    for pair in range(400):
        # Pair a 100-shingle text with a subset of 75 shingles (at the threshold) or 74 (below it).
        texts += [
            numbered_words(f"p{pair}w", 0, 104),
            numbered_words(f"p{pair}w", 0, 79 - pair % 2),
        ]
    chain = [numbered_words("c", 10 * step, 10 * step + 104) for step in range(30)]
    expected = brute_force_dedup(dict(enumerate(texts + chain)))
    assert sum(is_kept for *_, is_kept in expected) == 200 + 400 + 1
    assert_same_rows(
        near_duplicates(create_documents_df(spark, texts + chain)), expected
    )


def test_sparse_clusters_and_shared_passages_match_brute_force_with_small_leaf_size(
    spark, monkeypatch
):
    monkeypatch.setattr(text_dedup, "CHECK_SHINGLES", 1500)
    rng = random.Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(120)]
    overlapping_texts = [
        f"{passage} {generate_text(rng, rng.randint(5, 150))}" for _ in range(250)
    ]
    texts += overlapping_texts + [
        apply_random_edits(rng, text, 3) for text in overlapping_texts[:80]
    ]
    rng.shuffle(texts)
    expected = brute_force_dedup(dict(enumerate(texts)))
    assert 200 < sum(is_kept for *_, is_kept in expected) < 330
    result = near_duplicates(
        create_documents_df(spark, texts), ChosenPathConfig(leaf_size=16)
    )
    assert_same_rows(result, expected)


def test_large_duplicate_clusters_need_few_verifications_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirm = text_dedup._confirm
    monkeypatch.setattr(
        text_dedup,
        "_confirm",
        lambda groups, *args: candidate_counts.append(groups.count())
        or original_confirm(groups, *args),
    )
    rng = random.Random(4)
    original = generate_text(rng, 200)
    other = generate_text(rng, 200)
    texts = [apply_random_edits(rng, original, 1) for _ in range(2000)] + [other] * 2000
    result = near_duplicates(create_documents_df(spark, texts, tasks=8))
    assert_same_rows(result.groupBy("component_id").count(), [(0, 2000), (2000, 2000)])
    assert sum(candidate_counts) <= 4 * 2000


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_into_tiles = text_dedup.into_tiles
    monkeypatch.setattr(
        text_dedup,
        "into_tiles",
        lambda *args: tiled_row_counts.append(original_into_tiles(*args).count())
        or original_into_tiles(*args),
    )
    rng = random.Random(5)
    template = numbered_words("t", 0, 104)
    pages = [f"{template} {numbered_words(f'p{page}w', 0, 35)}" for page in range(1500)]
    edited_copies = [apply_random_edits(rng, pages[i % 2], 1) for i in range(1000)]
    suffixed_copies = [f"{page} again" for page in pages[2:12]]
    documents = create_documents_df(spark, pages + edited_copies + suffixed_copies)
    result = near_duplicates(documents, ChosenPathConfig(leaf_size=8)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, enumerate([*range(1500), *[0, 1] * 500, *range(2, 12)]))
    assert tiled_row_counts[0] < ChosenPathConfig().trees * documents.count()


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = numbered_words("w", 0, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nWORDS",
        "É a",
        "é a",
        long_text,
        long_text + " and more",
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "id sketch kept node version fingerprint"
    )
    null_id_df = documents.where("doc_id = 4").selectExpr("null", "* EXCEPT (doc_id)")
    input_df = documents.union(documents).union(null_id_df)
    expected = brute_force_dedup(dict(enumerate(texts)))
    assert_same_rows(near_duplicates(input_df), expected)

    kept_ids = {doc_id for doc_id, *_, is_kept in expected if is_kept}
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(
        deduplicated_df, [row for row in collect_rows(documents) if row[0] in kept_ids]
    )


def test_id_with_conflicting_texts_counts_once_regardless_of_row_order(spark):
    rows = [(-5, "alpha"), (2**62, "beta"), (7, "alpha"), (7, "beta")]
    input_dfs = [
        create_df(spark, "key long, body string", ordered_rows)
        for ordered_rows in (rows, rows[::-1])
    ]
    results = [
        sorted(collect_rows(near_duplicates(df, id_col="key", text_col="body")))
        for df in input_dfs
    ]
    assert results[0] == results[1]
    assert [is_kept for *_, is_kept in results[0]] in (
        [True, False, True],
        [True, True, False],
    )


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "alpha", source) for source in ("web", "books", None)]
    schema = "doc_id long, text string, source string"
    results = [
        collect_rows(drop_near_duplicates(create_df(spark, schema, r)))
        for r in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def test_empty_input_has_no_duplicates(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_tokens_match_independently_at_jaccard_rate():
    texts = [
        numbered_words(f"p{pair}w", 0, stop)
        for pair in range(500)
        for stop in (104, 79)
    ]
    tokens = shingles.minwise_tokens(
        shingles.shingle_sets(pa.array(texts), 5), 128, seed=0
    )
    match_counts = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(96, abs=0.8)
    assert match_counts.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.2)


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(threshold=0.5).trees
    )
    assert (
        ChosenPathConfig(threshold=1).trees,
        ChosenPathConfig(threshold=1).min_agreement,
    ) == (1, 128)
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)
