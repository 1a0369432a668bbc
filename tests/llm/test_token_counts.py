"""Tests for incrementally maintained token totals against a full recount of the corpus."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from platewise.llm.sentence_pieces import PieceModel
from platewise.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from platewise.sources.files import Folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, stop_at


@pytest.fixture
def counts(spark):
    def create_counts_df(*rows: tuple):
        df = create_df(
            spark, "source string, lang string, tokenizer string, n_tokens long", rows
        )
        return with_conflicting_columns(df, "documents tokens")

    return create_counts_df


def test_counts_tokens_in_full_text_and_records_tokenizer_version(spark, piece_file):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 400_000)]
    model = PieceModel(piece_file)
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "n_tokens tokenizer"
    )
    reference = SentencePieceProcessor(model_file=piece_file)
    assert model.version.startswith("piece_bpe_32k@")
    assert_same_rows(
        count_tokens(documents.union(documents), model).select(
            "doc_id", "n_tokens", "tokenizer"
        ),
        [
            (n, len(reference.encode(text or "")), model.version)
            for n, text in enumerate(texts)
        ]
        * 2,
    )
    assert count_tokens(create_documents_df(spark, []), model).collect() == []


def test_totals_match_full_recount_after_random_changes(spark, tmp_path, counts):
    rng, rollup, corpus = random.Random(2), TokenRollup(spark, str(tmp_path)), []

    def generate_rows(count: int) -> list[tuple]:
        choices = (
            ["web", "web", "books", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 7, 7, 2**40],
        )
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    for batch_id in range(4):
        rng.shuffle(corpus)
        deleted, before_update, corpus = corpus[:20], corpus[20:35], corpus[35:]
        inserted = generate_rows(50)
        after_update = generate_rows(len(before_update))
        corpus += inserted + after_update
        updates = update_deltas(counts(*before_update), counts(*after_update))
        assert rollup.commit(
            str(batch_id),
            insert_deltas(counts(*inserted)),
            delete_deltas(counts(*deleted)),
            updates,
        )

        doc_counts = Counter(row[:3] for row in corpus)
        token_totals = {
            key: sum(row[3] or 0 for row in corpus if row[:3] == key)
            for key in doc_counts
        }
        expected = [(*key, doc_counts[key], token_totals[key]) for key in doc_counts]
        assert_same_rows(rollup.totals(), expected)
    doc_counts_by_version = Counter(row[2] for row in corpus)
    assert_same_rows(rollup.totals_by().drop("tokens"), doc_counts_by_version.items())


def test_commit_is_idempotent_across_failures_and_replays(spark, tmp_path, counts):
    batch = insert_deltas(counts(("web", "en", "v1", 5), ("web", "en", "v1", 5)))
    for fail_after_commit in (False, True):
        with stop_at(Folder, "create_text", after=fail_after_commit):
            TokenRollup(spark, str(tmp_path)).commit("first", batch)
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit("empty", insert_deltas(counts()))
    assert not rollup.commit("first", batch)
    assert_same_rows(rollup.totals(), [("web", "en", "v1", 2, 10)])


def test_handles_out_of_order_delete_and_drops_empty_groups(spark, tmp_path, counts):
    rollup = TokenRollup(spark, str(tmp_path))
    document = counts(("web", "en", "v1", 5))
    assert rollup.totals().collect() == []
    rollup.commit("delete", delete_deltas(document))
    assert_same_rows(rollup.totals_by("lang"), [("v1", "en", -1, -5)])
    rollup.commit("insert", insert_deltas(document))
    assert rollup.totals().collect() == []
