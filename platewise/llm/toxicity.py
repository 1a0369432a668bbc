"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier uses a text's hashed words and stems, plus the probabilities from upstream
classifiers. It is trained on their out-of-fold probabilities: in-sample ones would leak labels,
making the classifier rely on them more than is justified on unseen texts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col

from platewise.llm.arrays import (
    Ragged,
    mark_run_starts,
    hash_strings,
    mix_bits,
    concat_rowwise,
    split_words,
)
from platewise.llm.frames import sanitize_text, with_computed_columns
from platewise.llm.logistic import LinearModel, fit_logistic
from platewise.llm.samples import Examples, collect_examples, sample_labelled_documents

_BUCKETS = 1 << 22
_STEM_LENGTHS = (4, 6)
_REPEATED_WORD_BUCKET = 0

# Log odds assigned to a category with no positive examples.
_NO_POSITIVES_LOG_ODDS = -20.0

_TYPOGRAPHIC_MARKS = "¡¿«»‘’‚“”„–—…"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training parameters for the chain. ``max_examples`` caps the number of labelled documents.

    Each classifier selects the ``max_features`` words and stems most predictive of its category,
    and the ``l1`` penalty then prunes them to a sparse subset.
    """

    max_examples: int = 12_000
    folds: int = 4
    max_features: int = 2_000
    l1: float = 0.03
    l2: float = 0.1


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one linear model per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[LinearModel, ...]

    def probabilities(self, features: Ragged) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per category."""
        result = np.empty((len(features), len(self.links)))
        for index, model in enumerate(self.links):
            result[:, index] = model.probability(features, result[:, :index])
        return result


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in that order.

    A null label excludes the document from that category's classifier only. A category with no
    positive examples gets a probability near 0 for every text.
    """
    sample = sample_labelled_documents(
        documents, labels, categories, config.max_examples, id_col, text_col
    )
    examples = collect_examples(sample, text_features, "int", len(categories))
    return ToxicityChain(tuple(categories), fit_links(examples, config))


def score_toxicity(
    documents: DataFrame,
    chain: ToxicityChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``rejected`` column and one ``<category>_score`` column per category.

    A document is rejected if any of the ``reject`` categories (default: all) reaches the threshold.
    Every row is scored on its full text, with null treated as empty. No shuffle is required.
    """
    scored = with_computed_columns(
        documents,
        sanitize_text(text_col),
        lambda texts: chain.probabilities(text_features(texts)).T,
        ", ".join(f"`{name}_score` double" for name in chain.categories),
    )
    scores = [col(f"`{name}_score`") for name in reject or chain.categories]
    return scored.withColumn("rejected", array_max(array(*scores)) >= threshold)


def text_features(texts: pa.Array) -> Ragged:
    """Return the distinct feature hash buckets of each text.

    Features are lower-cased words, their stems, punctuation runs such as ``!!!`` or ``***``, and a
    flag for any word occurring four times in a row. They are binary and not normalised by length,
    so an insult has the same weight in long and short texts.
    """
    raw_bytes = Ragged.of_bytes(texts)
    is_punct = _IS_PUNCTUATION[raw_bytes.values]
    without_punct = raw_bytes.with_values(
        np.where(is_punct, np.uint8(ord(" ")), raw_bytes.values)
    )
    vocabulary, words = split_words(without_punct.to_strings())
    vocabulary = pc.utf8_lower(pc.utf8_trim(vocabulary, _TYPOGRAPHIC_MARKS))
    hashes = [hash_strings(vocabulary)]
    for length in _STEM_LENGTHS:
        hashes.append(
            mix_bits(_hash_tokens(pc.utf8_slice_codeunits(vocabulary, 0, length)))
        )
    distinct_words = words.distinct()[0]
    word_buckets = _to_buckets(np.column_stack(hashes)).take(
        distinct_words.values, axis=0
    )
    lexical = Ragged(word_buckets.ravel(), len(hashes) * distinct_words.offsets)
    return concat_rowwise(
        [
            lexical,
            _punctuation_run_features(raw_bytes, is_punct),
            _repeated_word_features(words),
        ]
    ).distinct()[0]


def _punctuation_run_features(texts: Ragged, is_punct: np.ndarray) -> Ragged:
    is_run_start = mark_run_starts(is_punct)
    is_run_start[texts.starts] = True
    punctuation = texts.where(is_punct)
    run_offsets = np.append(
        np.flatnonzero(is_run_start[is_punct]), len(punctuation.values)
    )
    runs = Ragged(punctuation.values, run_offsets).to_strings()
    return Ragged(
        _to_buckets(_hash_tokens(runs)),
        np.searchsorted(run_offsets, punctuation.offsets),
    )


def _repeated_word_features(words: Ragged) -> Ragged:
    repeats_previous = ~mark_run_starts(words.values)
    repeats_previous[words.starts] = False
    matches = words.where(
        repeats_previous & np.roll(repeats_previous, 1) & np.roll(repeats_previous, 2)
    )
    return matches.with_values(
        np.full(len(matches.values), _REPEATED_WORD_BUCKET, np.int32)
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    encoded = tokens.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def _to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _BUCKETS).astype(np.int32)


def fit_links(
    examples: Examples, config: ChainTrainingConfig
) -> tuple[LinearModel, ...]:
    """Fit one model per label column, in chain order."""
    features = examples.features
    models = []
    out_of_fold = np.empty(examples.labels.shape)
    # Assign duplicate texts to the same fold to prevent label leakage.
    fold_ids = (
        mix_bits(features.reduce(np.bitwise_xor).astype(np.uint64)) % config.folds
    )
    for index, labels in enumerate(examples.labels.T):
        upstream_probs = out_of_fold[:, :index]
        models.append(_fit_link(examples, upstream_probs, labels, config))
        if index + 1 < out_of_fold.shape[1]:
            for held_out in (fold_ids == fold for fold in range(config.folds)):
                fold_model = _fit_link(
                    examples, upstream_probs, np.where(held_out, np.nan, labels), config
                )
                out_of_fold[held_out, index] = fold_model.probability(
                    features, upstream_probs
                )[held_out]
    return tuple(models)


def _fit_link(
    examples: Examples,
    upstream_probs: np.ndarray,
    labels: np.ndarray,
    config: ChainTrainingConfig,
) -> LinearModel:
    if not np.any(labels == 1):
        return LinearModel(
            np.empty(0, int),
            np.empty(0),
            np.zeros(upstream_probs.shape[1]),
            _NO_POSITIVES_LOG_ODDS,
        )
    features = examples.features
    has_label = ~np.isnan(labels)
    scales = _log_count_ratios(features, labels, config.max_features)
    selected_features = features.where(
        (scales > 0)[features.values] & np.repeat(has_label, features.lengths)
    )
    return fit_logistic(
        Ragged.of_lengths(
            selected_features.values, selected_features.lengths[has_label]
        ),
        labels[has_label],
        examples.counts[has_label],
        upstream_probs[has_label],
        scales,
        config.l1,
        config.l2,
    )


def _log_count_ratios(
    features: Ragged, labels: np.ndarray, max_features: int
) -> np.ndarray:
    """Return each bucket's positive-to-negative log-count ratio, or 0 if it is not a top feature.

    Scaling features by this ratio (Wang and Manning, 2012) lets a rare but predictive word get a
    large weight from a few examples.
    """
    positive, negative = (
        features.values[np.repeat(labels == y, features.lengths)] for y in (1, 0)
    )
    buckets, pos_counts = np.unique(positive, return_counts=True)
    all_neg_counts = np.zeros(_BUCKETS, np.int32)
    np.add.at(all_neg_counts, negative, np.int32(1))
    neg_counts = all_neg_counts[buckets]
    pos_rate = (np.sum(labels == 1) + 1) / (np.sum(labels >= 0) + 2)
    # Smooth with pseudo-counts at the base rate, so low-count buckets have little influence.
    log_ratio = np.log((pos_counts / pos_rate + 4) / (neg_counts / (1 - pos_rate) + 4))
    top_indices = np.argsort(-log_ratio * np.sqrt(pos_counts - 1), kind="stable")[
        :max_features
    ]
    top_indices = top_indices[
        (pos_counts[top_indices] > 1) & (log_ratio[top_indices] > 0)
    ]
    scales = np.zeros(_BUCKETS, np.float32)
    scales[buckets[top_indices]] = log_ratio[top_indices]
    return scales
