"""Tests for the quality model: held-out accuracy, text statistics and lookup tables."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from platewise.llm import queries
from platewise.llm.additive import BoostingConfig, fit_additive
from platewise.llm.quality import fit_quality_model, score_quality, term_effects
from platewise.llm.tables import SCHEMAS, read_labelled_corpus, read_corpus_table
from platewise.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def test_classifies_held_out_documents_accurately(spark, large_dir):
    result = queries.quality_scores(spark, large_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    assert "Exchange" not in physical_plan(result)
    rows = result.collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )

    true_labels = dict(
        collect_rows(
            read_corpus_table(spark, large_dir, "labels").select("doc_id", "quality")
        )
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 50


def test_scores_depend_only_on_text_and_training_labels(spark, tmp_path, small_dir):
    documents, labels = read_labelled_corpus(spark, small_dir)
    dummy_metadata = {
        "lang": lit("xx"),
        "source": lit("unknown"),
        "n_chars": lit(0).cast("long"),
    }
    documents.withColumns(dummy_metadata).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    expected = collect_rows(queries.quality_scores(spark, small_dir))
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), expected)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rng = random.Random(1)
    # The low-quality examples are synthetic text, deliberately corrupted for the test.
    clean_texts = [generate_text(rng, rng.randint(20, 900)) for _ in range(150)]
    examples = [
        text if n % 3 else text.replace(" ", "#### ")
        for n, text in enumerate(clean_texts)
    ]
    labels = [(n, int(n % 3 > 0), None) for n in range(150)] * 2 + [(150, None, 1)]
    train_df = with_conflicting_columns(
        create_documents_df(spark, [*examples, None]), "id labels features quality"
    )
    model = fit_quality_model(
        train_df.union(train_df), create_df(spark, SCHEMAS["labels"], labels)
    )
    assert "symbol_share" in list(term_effects(model))[:5]

    long_text = generate_text(rng, 400_000)
    texts = [
        long_text,
        long_text[:20_000] + long_text.replace(" ", "#### "),
        *EDGE_CASE_TEXTS,
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "score predicted"
    )
    scored = score_quality(documents.union(documents), model)
    assert scored.columns == documents.columns
    rows = sorted(collect_rows(scored.select("doc_id", "score", "predicted")))
    assert rows[::2] == rows[1::2] and all(0 <= score <= 1 for _, score, _ in rows)
    clean_row, corrupted_row, null_row, empty_row, *_ = rows[::2]
    assert (clean_row[2], corrupted_row[2]) == (1, 0) and null_row[1] == empty_row[1]


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_df(spark, SCHEMAS["labels"], [])
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    scored = score_quality(create_documents_df(spark, EDGE_CASE_TEXTS), model)
    assert {row.score for row in scored.collect()} == {0.5}


def test_text_statistics_for_short_and_empty_texts():
    empty_stats, short_stats = text_statistics(
        pa.array(["", "Ça va va\n\nÇa va va\n#1234."])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, short_stats)) == pytest.approx(
        {
            "characters": 25,
            "lower_case_share": 10 / 25,
            "upper_case_share": 2 / 25,
            "digit_share": 4 / 25,
            "space_share": 7 / 25,
            "stop_share": 1 / 25,
            "symbol_share": 1 / 25,
            "words": 7,
            "mean_word_length": 18 / 7,
            "word_length_spread": np.std([2] * 6 + [6]),
            "longest_word": 6,
            "short_word_share": 6 / 7,
            "letterless_word_share": 1 / 7,
            "capitalised_word_share": 2 / 7,
            "distinct_word_share": 3 / 7,
            "top_word_share": 4 / 7,
            "stutter_share": 2 / 7,
            "repeated_trigram_share": 1 / 5,
            "words_per_line": 7 / 3,
            "repeated_line_share": 1 / 3,
        }
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    unbatched_stats = [text_statistics(pa.array([text]))[0] for text in texts]
    assert np.array_equal(text_statistics(pa.array(texts)), unbatched_stats)


def test_main_effects_fit_nonlinearity_but_interactions_need_pairwise_terms():
    features = np.random.default_rng(2).uniform(-1, 1, (6000, 5))

    def fit_and_evaluate(labels: np.ndarray, pairs: int):
        train_data = features[:4000], labels[:4000] * 1.0, np.ones(4000)
        model = fit_additive(*train_data, BoostingConfig(pairs=pairs))
        return model, np.mean(
            (model.probability(features[4000:]) > 0.5) == labels[4000:]
        )

    assert fit_and_evaluate(np.abs(features[:, 0]) < 0.4, pairs=0)[1] > 0.97
    xor_labels = features[:, 1] * features[:, 3] < 0
    assert fit_and_evaluate(xor_labels, pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(xor_labels, pairs=1)
    assert accuracy > 0.93 and [term for term in model.tables if len(term) == 2] == [
        (1, 3)
    ]
