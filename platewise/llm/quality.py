"""Text quality scoring with an additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewise.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from platewise.llm.arrays import Ragged
from platewise.llm.frames import sanitize_text, with_computed_columns
from platewise.llm.samples import collect_examples, sample_labelled_documents
from platewise.llm.text_statistics import STATISTICS, text_statistics


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit a binary classifier for label 1 on at most ``max_examples`` labelled documents.

    Features come only from the text. Null labels are ignored; with no labels every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> Ragged:
        lengths = np.full(len(texts), len(STATISTICS))
        return Ragged.of_lengths(text_statistics(texts).ravel(), lengths)

    sample = sample_labelled_documents(
        documents, labels, [label_col], max_examples, id_col, text_col
    )
    examples = collect_examples(sample, extract_features, "float", label_count=1)
    features = examples.features.values.reshape(-1, len(STATISTICS))
    return fit_additive(features, examples.labels[:, 0], examples.counts, boosting)


def score_quality(
    documents: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` columns.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. Every row is scored on its
    full text, with null treated as empty. Identical texts get identical scores. Needs no shuffle.
    """
    scored = with_computed_columns(
        documents,
        sanitize_text(text_col),
        lambda texts: [model.probability(text_statistics(texts))],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def term_effects(model: AdditiveModel) -> dict[str, float]:
    """Return the log-odds range of each feature or pairwise interaction, largest first."""
    effects = {
        " x ".join(STATISTICS[feature] for feature in term): float(np.ptp(table))
        for term, table in model.tables.items()
    }
    return dict(sorted(effects.items(), key=lambda item: -item[1]))
