"""Language-agnostic text statistics for distinguishing prose from low-quality content."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import (
    Ragged,
    hash_windows,
    dictionary_encode_lists,
    mix_bits,
    split_words,
)

STATISTICS = (
    "characters",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "stop_share",
    "symbol_share",
    "words",
    "mean_word_length",
    "word_length_spread",
    "longest_word",
    "short_word_share",
    "letterless_word_share",
    "capitalised_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
_SHARES = STATISTICS[1:7]

# Punctuation that ends a sentence or a clause.
_STOP_PUNCTUATION = ".,;:?。、，"


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, in ``STATISTICS`` column order. Ratios over empty input are 0."""
    vocabulary, words = split_words(texts)
    text_lengths = pc.utf8_length(texts).to_numpy()
    features = (
        _spelling_features(vocabulary, words, text_lengths)
        | _repetition_features(words)
        | _line_features(texts, words)
    )
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def _spelling_features(
    vocabulary: pa.Array, words: Ragged, text_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute character class counts and lengths once per distinct word, then aggregate by text."""
    code_points = Ragged.of_code_points(vocabulary)
    classes = code_points.with_values(_classify_code_points(code_points.values))
    counts = (
        np.bincount(classes.rows() * 6 + classes.values, minlength=6 * len(classes))
        .reshape(-1, 6)
        .T
    )
    word_lengths = classes.lengths

    def sum_by_text(per_word: np.ndarray) -> np.ndarray:
        return words.with_values(per_word.astype(np.int64).take(words.values)).reduce(
            np.add
        )

    class_totals = [sum_by_text(count) for count in counts]
    word_chars = sum(class_totals)
    class_totals[_SPACE] += text_lengths - word_chars
    mean_length = _safe_ratio(word_chars, words.lengths)
    variance = _safe_ratio(sum_by_text(word_lengths**2), words.lengths) - mean_length**2
    return {
        name: _safe_ratio(total, text_lengths)
        for name, total in zip(_SHARES, class_totals)
    } | {
        "characters": text_lengths,
        "words": words.lengths,
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(np.maximum(variance, 0)),
        "longest_word": words.with_values(word_lengths.take(words.values)).reduce(
            np.maximum
        ),
        "short_word_share": _safe_ratio(sum_by_text(word_lengths <= 3), words.lengths),
        "letterless_word_share": _safe_ratio(
            sum_by_text(counts[_LOWER] + counts[_UPPER] == 0), words.lengths
        ),
        "capitalised_word_share": _safe_ratio(
            sum_by_text(counts[_UPPER] > 0), words.lengths
        ),
    }


def _repetition_features(words: Ragged) -> dict[str, np.ndarray]:
    distinct_words, frequencies = words.distinct()
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.starts] = False
    trigrams = hash_windows(
        words.with_values(mix_bits(words.values.astype(np.uint64) + 1)), 3
    )
    top_frequency = distinct_words.with_values(frequencies).reduce(np.maximum)
    return {
        "distinct_word_share": _safe_ratio(distinct_words.lengths, words.lengths),
        "top_word_share": _safe_ratio(top_frequency, words.lengths),
        "stutter_share": _safe_ratio(
            words.where(repeats_previous).lengths, words.lengths
        ),
        "repeated_trigram_share": _repeated_share(trigrams),
    }


def _line_features(texts: pa.Array, words: Ragged) -> dict[str, np.ndarray]:
    _, lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    return {
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "repeated_line_share": _repeated_share(lines),
    }


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    distinct_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_points.max(initial=0) + 1, np.int8)
    class_lookup[distinct_points] = [
        _classify_char(chr(point)) for point in distinct_points
    ]
    return class_lookup[code_points]


def _classify_char(char: str) -> int:
    if char.isspace():
        return _SPACE
    if char in _STOP_PUNCTUATION:
        return _STOP
    if char.isupper():
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
        unicodedata.category(char)[0], _SYMBOL
    )


def _repeated_share(items: Ragged) -> np.ndarray:
    return _safe_ratio(items.lengths - items.distinct()[0].lengths, items.lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
