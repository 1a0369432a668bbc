"""Bounded samples of labelled documents for training the classifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    exists,
    isnotnull,
    lit,
    xxhash64,
)

from platewise.llm.arrays import Ragged
from platewise.llm.frames import deduplicate_by_id, sanitize_text, with_computed_columns
from platewise.sources.scratch import materialize


@dataclass(frozen=True)
class Examples:
    """Training data: features, labels (one column each, NaN if unknown) and sample weights."""

    features: Ragged
    labels: np.ndarray
    counts: np.ndarray


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``id``, ``text``, ``labels`` and ``stands_for``.

    Sampling is stratified to preserve rare classes: documents with and without a positive label
    each get half of the quota, plus any the other class leaves unused. ``stands_for`` is the sample
    weight that corrects for this in training. Within each class, the ids with the lowest hashes are
    selected, so the sample does not depend on partitioning or row order.

    A label is 1 if it is positive in any row for that id, and null if it is null in all of them.
    Unlabelled documents are dropped, and the rest are deduplicated by id.
    """
    if max_examples < 2:
        raise ValueError("a sample needs room for both classes")
    label_flags = [
        F.max(col(name).cast("double") > 0).cast("double") for name in label_cols
    ]
    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    labelled = materialize(
        labels.groupBy(col(id_col).alias("id"))
        .agg(array(*label_flags).alias("labels"))
        .where(exists("labels", isnotnull))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    is_positive = array_max("labels") > 0
    num_positive, num_negative = labelled.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()

    def sample_class(
        df: DataFrame, class_size: int, other_class_size: int
    ) -> DataFrame:
        quota = max(max_examples // 2, max_examples - other_class_size)
        class_sample = df.orderBy(xxhash64("id"), "id").limit(quota)
        return class_sample.withColumn("stands_for", lit(max(class_size / quota, 1.0)))

    sampled_labels = sample_class(
        labelled.where(is_positive), num_positive, num_negative
    ).union(sample_class(labelled.where(~is_positive), num_negative, num_positive))
    examples = deduplicate_by_id(
        texts.join(broadcast(sampled_labels), "id"), "id", xxhash64("text")
    )
    return examples.withColumn("text", sanitize_text("text"))


def collect_examples(
    sample: DataFrame,
    extract_features: Callable[[pa.Array], Ragged],
    feature_type: str,
    label_count: int,
) -> Examples:
    """Extract features on the executors and collect the examples, without text, ordered by id."""
    schema = f"features array<{feature_type}>"
    with_features = with_computed_columns(
        sample, col("text"), lambda t: [extract_features(t).to_lists()], schema
    )
    table = with_features.drop("text").toArrow().sort_by("id")
    features, labels = (
        Ragged.of_lists(_combine_chunks(table[name])) for name in ("features", "labels")
    )
    weights = table["stands_for"].to_numpy()
    label_matrix = labels.values.reshape(len(table), label_count)
    return Examples(features, label_matrix, weights / weights.min(initial=np.inf))


def _combine_chunks(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
