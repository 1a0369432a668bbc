"""What the tokenizers share. Above all, each different word is tokenized only once per task."""

import hashlib
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import Ragged, get_lengths, slice_by_size

# Bytes of text to tokenize at a time, of new words to encode at a time, and of words to remember.
TEXT_SLICE_BYTES = 2 << 20
_NEW_WORD_BYTES = 1 << 17
_MEMO_BYTES = 40 << 20


class Encoder(Protocol):
    """A tokenizer that can be sent to tasks."""

    version: str

    def encode(self, texts: pa.Array) -> Ragged:
        """The token ids of each text, without start or end ids."""


class WordCache:
    """The ids of the words that a task has met. When it is full, the later half is forgotten."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        texts: Ragged,
        cuts: np.ndarray,
        encode_words: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """The ids of texts given as bytes. ``cuts`` marks bytes that always begin a token."""
        cuts[texts.starts] = True
        bounds = np.append(np.flatnonzero(cuts), len(cuts))
        words = Ragged(texts.values, bounds).to_strings().dictionary_encode()
        slots = self._remember(words.dictionary, encode_words)
        ids = Ragged.of_lists(self._ids.take(slots).take(words.indices))
        return Ragged(ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)])

    def _remember(
        self, words: pa.Array, encode_words: Callable[[pa.Array], Ragged]
    ) -> np.ndarray:
        """Where each of these different words is in the memo, after adding the new ones."""
        while len(self._words) and self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]

        found = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        known = np.flatnonzero(found >= 0)
        slots = np.full(len(words), -1)
        slots[found[known]] = known
        is_new = slots < 0
        new = words.filter(is_new)
        slots[is_new] = len(self._words) + np.arange(len(new))

        encoded = [
            encode_words(new[span])
            for span in slice_by_size(get_lengths(new), _NEW_WORD_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, *(ids.to_lists() for ids in encoded)])
        return slots


def with_marks(ids: Ragged, start_id: int | None, end_id: int | None) -> Ragged:
    """The rows, each between the given ids; ``None`` adds nothing on that side."""
    if start_id is not None:
        ids = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[:-1], start_id), ids.lengths + 1
        )
    if end_id is not None:
        ids = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )
    return ids


def file_version(path: str) -> str:
    """A name for a vocabulary file that changes whenever its content does."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )
