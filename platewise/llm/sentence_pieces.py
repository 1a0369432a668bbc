"""SentencePiece encoding and decoding with vectorised byte-pair merges.

The ``sentencepiece`` package is used only to load the model file. Tasks operate on flat arrays and
produce exactly the same ids and texts as the package. No shuffle is required.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from platewise.llm.arrays import Ragged, mark_run_starts, get_lengths
from platewise.llm.encoders import TEXT_SLICE_BYTES, WordCache, file_version, with_marks
from platewise.llm.frames import sanitize_text, with_computed_columns
from platewise.llm.merges import MergeTable, pair_keys

# SentencePiece's whitespace marker. Occurrences in the input text are treated as spaces.
_SPACE_MARK = "▁"
_SPACE = ord(" ")

# Detects unsupported model types and normalisation rules, which encode this text differently.
_PROBE_TEXT = (
    "  Unbelievably,\tthe ﬁrst ＡBC  costs 1234 €\n\U0001f9ff internationalisation "
)


def encode_texts(
    documents: DataFrame,
    model: "PieceModel",
    text_col: str = "text",
    add_start: bool = False,
    add_end: bool = True,
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, replacing any existing one.

    Null text is treated as empty and yields only the requested BOS and EOS ids. All rows are kept,
    including duplicates. When two pairs have the same score, the leftmost merges first.
    """

    def encode(texts: pa.Array):
        return [model.marked(model.encode(texts), add_start, add_end).to_lists()]

    text = sanitize_text(text_col)
    return with_computed_columns(
        documents, text, encode, "ids array<int>", TEXT_SLICE_BYTES
    )


def decode_ids(df: DataFrame, model: "PieceModel", ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any existing one.

    Null lists are treated as empty. BOS and EOS ids produce no text, null and out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """

    def decode(id_lists: pa.Array):
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        return [model.decode(Ragged.of_lengths(flat_ids, get_lengths(id_lists)))]

    return with_computed_columns(
        df, col(ids_col).cast("array<bigint>"), decode, "decoded string"
    )


def round_trip(
    documents: DataFrame, model: "PieceModel", text_col: str = "text"
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_ids``, using one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array):
        ids = model.marked(model.encode(texts), add_start=False, add_end=True)
        return [ids.to_lists(), model.decode(ids)]

    schema = "ids array<int>, decoded string"
    return with_computed_columns(
        documents, sanitize_text(text_col), encode_and_decode, schema, TEXT_SLICE_BYTES
    )


class PieceModel:
    """Lookup tables built from a SentencePiece model file.

    Requires a BPE model with byte fallback, no normalisation and a dummy prefix space, as is
    typical for language models. Other models raise ``ValueError``.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self.version = file_version(path)
        self._size = processor.get_piece_size()
        self._start = processor.bos_id()
        self._end = processor.eos_id()
        self._unknown = processor.unk_id()
        all_ids = list(range(self._size))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_control = np.array(processor.is_control(all_ids))
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._has_space = np.array([piece.startswith(" ") for piece in pieces])

        is_text = ~(self._is_control | self._is_byte | processor.is_unknown(all_ids))
        vocabulary = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if is_text[piece_id]
        }
        self._prepare_encoding(vocabulary, np.array(processor.get_score(all_ids)))
        self._prepare_decoding(vocabulary, processor.decode([self._unknown]))

        probe_ids = self.encode(pa.array([_PROBE_TEXT])).values.tolist()
        if not self._is_byte.any() or probe_ids != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback and raw text"
            )

    def _prepare_encoding(self, vocabulary: dict[str, int], scores: np.ndarray) -> None:
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        # Characters without their own piece get symbol ids beyond the end of the vocabulary.
        characters = {
            char: vocabulary.get(char, self._size + ord(char))
            for char in "".join(vocabulary)
        }
        symbols = characters | vocabulary
        self._merges = MergeTable(
            {
                (symbols[piece[:split]], symbols[piece[split:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for piece, piece_id in vocabulary.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            }
        )
        self._characters = pd.Index([ord(char) for char in characters], np.int32)
        self._character_symbols = np.array(list(characters.values()), np.int32)
        code_points = Ragged.of_code_points(pa.array(list(vocabulary)))
        adjacent_pairs = pair_keys(np.roll(code_points.values, 1), code_points.values)[
            code_points.positions() > 0
        ]
        self._adjacent = pd.Index(adjacent_pairs).unique()
        self._memo = WordCache()

    def _prepare_decoding(self, vocabulary: dict[str, int], unknown_text: str) -> None:
        surfaces = [b""] * self._size + ["�".encode()]
        for piece, piece_id in vocabulary.items():
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self._unknown] = unknown_text.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def marked(self, ids: Ragged, add_start: bool, add_end: bool) -> Ragged:
        """Add the model's BOS and EOS ids to each row, as requested."""
        return with_marks(
            ids, self._start if add_start else None, self._end if add_end else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, without BOS or EOS ids."""
        text_bytes = Ragged.of_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        prefixed_bytes = np.insert(text_bytes.values, text_bytes.starts, _SPACE)
        prefixed_texts = Ragged.of_lengths(
            prefixed_bytes, text_bytes.lengths + (text_bytes.lengths > 0)
        )
        is_space = prefixed_bytes == _SPACE
        return self._memo.encode(
            prefixed_texts, is_space & mark_run_starts(is_space), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        code_points = Ragged.of_code_points(words)
        char_indices = self._characters.get_indexer(code_points.values)
        symbols = np.where(
            char_indices >= 0,
            self._character_symbols[char_indices],
            self._size + code_points.values,
        )
        # Split between characters never adjacent in a piece, as they cannot merge. This breaks up
        # long runs in scripts written without spaces.
        is_boundary = (
            self._adjacent.get_indexer(
                pair_keys(np.roll(code_points.values, 1), code_points.values)
            )
            < 0
        )
        is_boundary[code_points.starts] = True
        merged = self._merges.apply(
            Ragged(symbols, np.append(np.flatnonzero(is_boundary), len(is_boundary)))
        )
        return self._with_byte_fallback(
            code_points.with_values(merged).where(merged >= 0)
        )

    def _with_byte_fallback(self, symbols: Ragged) -> Ragged:
        """Replace out-of-vocabulary characters with their UTF-8 byte pieces."""
        is_unknown = symbols.values >= self._size
        code_points = (symbols.values[is_unknown] - self._size).astype("<i4")
        token_counts = np.ones(len(is_unknown), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = Ragged.of_lengths(np.repeat(symbols.values, token_counts), token_counts)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids.values[np.repeat(is_unknown, token_counts)] = self._byte_ids[utf8_bytes]
        return Ragged(ids.values, ids.offsets[symbols.offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        is_valid = (ids.values >= 0) & (ids.values < self._size)
        ids = ids.with_values(np.where(is_valid, ids.values, self._unknown))
        # Strip the prefix space added during encoding from each row's first non-control piece.
        first_indices = ids.with_values(np.arange(len(is_valid))).where(
            ~self._is_control[ids.values]
        )
        first_indices = first_indices.values[first_indices.starts]
        prefix_indices = first_indices[self._has_space[ids.values[first_indices]]]

        ids.values[self._stray_bytes(ids)] = self._size
        pieces = Ragged.of_bytes(self._surfaces.take(ids.values))
        offsets = pieces.offsets[ids.offsets] - np.searchsorted(
            prefix_indices, ids.offsets
        )
        return Ragged(
            np.delete(pieces.values, pieces.offsets[prefix_indices]), offsets
        ).to_strings()

    def _stray_bytes(self, ids: Ragged) -> np.ndarray:
        """Return the indices of byte pieces that are not part of a valid UTF-8 sequence."""
        byte_indices = np.flatnonzero(self._is_byte[ids.values])
        is_run_start = mark_run_starts(
            byte_indices - np.arange(len(byte_indices))
        ) | np.isin(byte_indices, ids.offsets)
        # Separate the runs with spaces to validate them in one call; invalid bytes become "?".
        buffer_indices = np.arange(len(byte_indices)) + np.cumsum(is_run_start)
        buffer = np.full(
            len(byte_indices) + np.count_nonzero(is_run_start), _SPACE, np.uint8
        )
        buffer[buffer_indices] = Ragged.of_bytes(
            self._surfaces.take(ids.values[byte_indices])
        ).values
        sanitized = (
            buffer.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return byte_indices[
            np.frombuffer(sanitized, np.uint8)[buffer_indices] != buffer[buffer_indices]
        ]
