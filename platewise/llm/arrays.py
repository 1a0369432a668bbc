"""Flat-array views of the texts and lists in an Arrow batch, for use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """The rows of an Arrow list array; a null list is empty."""
        return cls.of_lengths(
            lists.flatten().to_numpy(zero_copy_only=False), get_lengths(lists)
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """The bytes of each string or binary value, without copying them."""
        wide = texts.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> "Ragged":
        """The Unicode code points of each string."""
        joined = cls.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(joined, "<i4"), pc.utf8_length(texts).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """Where the rows that are not empty begin."""
        return self.offsets[:-1][self.lengths > 0]

    def rows(self) -> np.ndarray:
        """For each value, the row it is in."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """For each value, its place within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Other values in rows of the same lengths."""
        return Ragged(values, self.offsets)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Each row's values combined, as by ``np.add``; 0 for an empty row."""
        reduced = operation.reduceat(self.values, self.starts)
        result = np.zeros(len(self), reduced.dtype)
        result[self.lengths > 0] = reduced
        return result

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Each row's different values in rising order, and how often each of them occurs."""
        ordered = self.with_values(self.values.copy())
        for row in ordered:
            row.sort()
        first = mark_run_starts(ordered.values)
        first[self.starts] = True
        return ordered.where(first), np.diff(np.flatnonzero(first), append=len(first))

    def to_lists(self) -> pa.Array:
        """The rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_strings(self) -> pa.Array:
        """Rows of bytes as an Arrow string array. The bytes are neither copied nor validated."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)


def concat_rowwise(parts: Sequence[Ragged]) -> Ragged:
    """Each row of the first part followed by the same row of the other parts."""
    offsets = sum(part.offsets for part in parts)
    values = np.empty(offsets[-1], parts[0].values.dtype)
    filled = offsets[:-1]
    for part in parts:
        values[np.repeat(filled, part.lengths) + part.positions()] = part.values
        filled = filled + part.lengths
    return Ragged(values, offsets)


def get_lengths(values: pa.Array) -> np.ndarray:
    """The elements of each list, or the bytes of each string; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first value and each one that differs from the one before."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most ``limit``, or single larger items."""
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The different words of the texts, and each text as indexes into them.

    A word is a run of characters other than ASCII white space.
    """
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def dictionary_encode_lists(parts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The different strings in some lists, and each list's non-empty ones as indexes into them."""
    strings = parts.flatten()
    coded = strings.dictionary_encode()
    indexes = Ragged.of_lengths(coded.indices.to_numpy(), get_lengths(parts))
    return coded.dictionary, indexes.where(get_lengths(strings) > 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers in which every output bit depends on every input bit."""
    # The shifts and multipliers are those of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(sequences: Ragged, width: int) -> Ragged:
    """A hash of every run of ``width`` values in each row. A shorter, non-empty row is one run."""
    lengths = sequences.lengths
    # Zeros after each row keep its windows from reaching into the next.
    places = np.arange(len(sequences.values)) + sequences.rows() * (width - 1)
    padded = np.zeros(len(places) + (len(sequences) + 1) * (width - 1), np.uint64)
    padded[places] = sequences.values
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    factors = mix_bits(np.arange(1, width + 1, dtype=np.uint64)) | 1
    for shift, factor in enumerate(factors):
        hashes += padded[shift : shift + len(hashes)] * factor
    windows = np.maximum(lengths - width + 1, 1)
    first = sequences.with_values(places).where(
        sequences.positions() < np.repeat(windows, lengths)
    )
    return first.with_values(mix_bits(hashes[first.values]))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log odds as probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
