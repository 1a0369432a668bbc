"""Byte-level BPE with the ``tokenizers`` package, cached so each distinct word is encoded once."""

import itertools
import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewise.llm.arrays import Ragged
from platewise.llm.encoders import WordCache, file_version, with_marks


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
# Visible ASCII, plus UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = _byte_lookup_table(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)

# A word of Latin, Greek or Cyrillic letters, which the byte-level regex never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_WORDS_PER_TEXT = 100


class BytePairEncoder:
    """A tokenizer loaded from a ``tokenizers`` JSON file. Texts are never truncated or padded.

    Special token strings in the input map to their special ids, matching the package default,
    unless ``special_as_text`` is set. Non-byte-level tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.version = file_version(path)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._memo = WordCache()
        self._whole = self._unsplit = None

        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added = [token["content"] for token in config["added_tokens"]]
        self._separator = _find_separator_char(config["model"])
        self._splits_at_words = (
            self._separator is not None
            and config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(re.match(_PLAIN_WORD, token + "a") for token in self._added)
        )

    def __getstate__(self) -> dict:
        return vars(self) | {"_whole": None, "_unsplit": None}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding BOS or EOS tokens."""
        if self._whole is None:
            self._load()
        if not self._splits_at_words:
            return _encode_each(self._whole, texts)

        text_bytes = Ragged.of_bytes(texts)
        is_word_start = _mark_word_starts(text_bytes.values)
        for token in self._added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_word_start[text_bytes.offsets[row] : text_bytes.offsets[row + 1]] = (
                    False
                )
        # Ignore boundaries at a text's last byte, where the lookahead reads into the next text.
        is_word_start[text_bytes.starts - 1] = False
        return self._memo.encode(text_bytes, is_word_start, self._encode_words)

    def _load(self) -> None:
        self._whole = Tokenizer.from_str(self._definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._whole.encode_special_tokens = self._special_as_text
        self._unsplit = Tokenizer(self._whole.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        other_ids = _encode_each(self._whole, words.filter(~is_plain))
        plain_ids = self._encode_plain(words.filter(is_plain))
        combined_ids = pa.concat_arrays([other_ids.to_lists(), plain_ids.to_lists()])
        return Ragged.of_lists(
            combined_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))
        )

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Encode plain words in joined batches, skipping the regex, which halves the work."""
        joined = with_marks(Ragged.of_bytes(words), None, ord(self._separator))
        offsets = np.append(joined.offsets[:-1:_WORDS_PER_TEXT], len(joined.values))
        ids = _encode_each(
            self._unsplit, Ragged(joined.values, offsets).to_strings()
        ).values
        is_separator = ids == self._unsplit.encode(self._separator).ids[0]
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    flat_ids = np.fromiter(itertools.chain.from_iterable(ids), np.int32)
    return Ragged.of_lengths(flat_ids, np.fromiter(map(len, ids), np.int64, len(ids)))


def _find_separator_char(model: dict) -> str | None:
    """Return a control character that makes adjacent words tokenize independently, or None."""
    unsupported_options = (
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    merged_chars = set("".join(token for token in model["vocab"] if len(token) > 1))
    # A byte-level vocabulary represents control character n as code point 256 + n.
    unmerged_codes = (
        code
        for code in range(9)
        if chr(256 + code) in model["vocab"].keys() - merged_chars
    )
    return next(map(chr, unmerged_codes), None)


def _mark_word_starts(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of bytes before which the byte-level regex splits, regardless of context.

    It splits before the last whitespace preceding a visible character, after that whitespace if
    it is a newline, and at the end of each run of letters.
    """
    is_word_start = np.zeros(len(text_bytes), bool)
    current_bytes = text_bytes[:-1]
    next_bytes = text_bytes[1:]
    next_is_visible = _IS_VISIBLE_LEAD_BYTE.take(next_bytes)
    is_letter = _IS_LETTER.take(text_bytes)
    is_line_break = (current_bytes == ord("\n")) & next_is_visible
    is_word_start[:-1] = is_line_break | (current_bytes == ord(" ")) & next_is_visible
    is_word_start[1:] |= is_line_break | is_letter[:-1] & ~is_letter[1:] & (
        next_bytes < 0x80
    )
    return is_word_start
