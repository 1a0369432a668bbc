"""Tests for the toxicity classifier chain on held-out documents and for its logistic regression.

The "insults" and "threats" are nonsense words made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from platewise.llm import queries, toxicity
from platewise.llm.arrays import Ragged
from platewise.llm.logistic import fit_logistic
from platewise.llm.samples import Examples, sample_labelled_documents
from platewise.llm.tables import read_labelled_corpus
from platewise.llm.toxicity import (
    ChainTrainingConfig,
    fit_toxicity_chain,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

LABEL_SCHEMA = "doc_id long, insult int, threat int, abuse int"
CATEGORIES = ["insult", "threat", "abuse"]


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a chain where abuse means insult or threat, but is unlabelled for texts with 'zorgle'."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        insult = rng.choice(["", "", "", "", "grumf", "zorgle"])
        threat = rng.choice(["", "", "", "xyzzy"])
        texts.append(
            f"{generate_text(rng, 30)} {insult} {generate_text(rng, 30)} {threat}"
        )
        abuse = None if insult == "zorgle" else int(bool(insult or threat))
        labels.append((doc_id, int(bool(insult)), int(bool(threat)), abuse))
    return fit_toxicity_chain(
        create_documents_df(spark, texts),
        create_df(spark, LABEL_SCHEMA, labels),
        CATEGORIES,
    )


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, large_dir):
    documents, labels = read_labelled_corpus(spark, large_dir)
    train_labels = labels.where(~queries.is_held_out()).withColumn(
        "spam", col("quality") == 0
    )
    chain = fit_toxicity_chain(documents, train_labels, ["spam", "toxic"])
    held_out = documents.join(labels.where(queries.is_held_out()), "doc_id")
    scored = score_toxicity(held_out, chain, ["toxic"])
    rejection_rates = dict(
        collect_rows(scored.groupBy("toxic").agg(avg(col("rejected").cast("int"))))
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.01


def test_query_scores_every_document_without_shuffle(spark, small_dir):
    result = queries.toxicity_scores(spark, small_dir)
    assert "Exchange" not in physical_plan(result)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == list(range(200))
    assert all(row.toxic == (row.toxic_score >= 0.5) for row in rows)
    assert 0 < sum(row.toxic for row in rows) < 50


def test_downstream_classifier_learns_from_upstream_predictions(spark, chain):
    texts = ["Ba ke lo mi.", "Ba GRUMF, lo.", "Ba «zorgle» lo.", "Ba ke/xyzzy!"]
    scored = score_toxicity(
        create_documents_df(spark, texts), chain, reject=["threat"]
    ).orderBy("doc_id")
    flags = scored.select(
        *(col(f"{name}_score") > 0.5 for name in CATEGORIES), "rejected"
    )
    assert collect_rows(flags) == [
        (False, False, False, False),
        (True, False, True, False),
        (True, False, True, False),
        (False, True, True, True),
    ]


def test_downstream_classifier_does_not_rely_on_overfitted_upstream_predictions():
    rng = random.Random(2)
    features = toxicity.text_features(
        pa.array([generate_text(rng, 80) for _ in range(400)])
    )
    random_labels = np.array([rng.random() < 0.5 for _ in range(400)], float)
    examples = Examples(
        features, np.column_stack([random_labels, random_labels]), np.ones(400)
    )
    classifiers = toxicity.fit_links(examples, ChainTrainingConfig())
    assert np.mean((classifiers[0].probability(features) > 0.5) == random_labels) > 0.9
    assert classifiers[1].input_weights[0] < 1


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, chain):
    long_text = generate_text(random.Random(3), 400_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} grumf"]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "rejected insult_score features"
    )
    scored = score_toxicity(documents.union(documents), chain)
    assert scored.columns == [*documents.columns, "threat_score", "abuse_score"]
    assert_same_rows(
        scored.select("doc_id", "rejected", col("abuse_score").between(0, 1)),
        [(doc_id, doc_id == len(texts) - 1, True) for doc_id in range(len(texts))] * 2,
    )
    assert score_toxicity(create_documents_df(spark, []), chain).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (False, False, False)),
        ([(n, 1, 0, None) for n in range(9)], (True, False, False)),
    ],
)
def test_missing_or_single_class_labels_give_constant_predictions(
    spark, labels, expected
):
    documents = create_documents_df(spark, EDGE_CASE_TEXTS)
    chain = fit_toxicity_chain(
        documents, create_df(spark, LABEL_SCHEMA, labels), CATEGORIES
    )
    scored = score_toxicity(documents, chain)
    flags = scored.select(*(col(f"{name}_score") > 0.5 for name in CATEGORIES))
    assert set(collect_rows(flags)) == {expected}


def test_sample_is_bounded_keeps_rare_class_and_is_independent_of_partitioning(spark):
    documents = with_conflicting_columns(
        create_documents_df(spark, [None, *map(str, range(1, 60))]), "id labels"
    )
    rows = [(0, 0, None, None), (0, 1, 0, None), (1, None, None, None)]
    rows += [(None, 1, 1, 1), (99, 1, 1, 1)]
    labels = create_df(
        spark, LABEL_SCHEMA, rows + [(doc_id, 0, 0, 0) for doc_id in range(2, 50)]
    )

    def collect_sample(df, max_examples: int) -> list[tuple]:
        return sorted(
            collect_rows(
                sample_labelled_documents(
                    df, labels, CATEGORIES, max_examples, "doc_id", "text"
                )
            )
        )

    full_sample = collect_sample(documents.union(documents), 100)
    assert len(full_sample) == 49 and full_sample[0] == (0, "", [1, 0, None], 1)
    assert [row[-1] for row in collect_sample(documents, 10)] == [1] + [48 / 9] * 9
    assert collect_sample(documents, 10) == collect_sample(documents.repartition(7), 10)


def test_logistic_fit_converges_to_regularized_loss_optimum():
    rng = np.random.default_rng(4)
    binary_features = rng.random((600, 40)) < rng.random(40) / 2
    dense_features = rng.random((600, 1))
    labels = (
        binary_features[:, :4] @ [3, -3, 2, 1]
        + 2 * dense_features[:, 0]
        + rng.logistic(size=600)
        > 2
    ) * 1.0
    features = Ragged.of_lengths(
        np.nonzero(binary_features)[1], binary_features.sum(axis=1)
    )
    sample_weights = rng.choice([0.5, 1.5], 600)
    model = fit_logistic(
        features, labels, sample_weights, dense_features, l1=4.0, l2=0.5
    )

    weights = np.zeros(40)
    weights[model.buckets] = model.weights
    gradient = (
        sample_weights
        * (model.probability(features, dense_features) - labels)
        @ binary_features
        + 0.5 * weights
    )
    assert 3 <= len(model.buckets) < 25
    assert gradient[model.buckets] == pytest.approx(
        -4 * np.sign(model.weights), abs=0.3
    )
    assert np.abs(gradient).max() < 4.3
