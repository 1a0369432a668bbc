"""Tests for the binary token file format and for reading and writing the token store with Spark."""

import io
import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from platewise.llm import queries
from platewise.llm.byte_pairs import BytePairEncoder
from platewise.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from platewise.llm.tables import read_corpus_table
from platewise.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def serialize_parts(parts: list[np.ndarray], layout: PlaneLayout) -> bytes:
    buffer = io.BytesIO()
    writer = PlaneWriter(buffer, layout)
    for part in parts:
        writer.append(part)
    writer.finish()
    return buffer.getvalue()


def expected_token_rows(tokenizer_path: str, rows: list[tuple]) -> list[tuple]:
    """Return (id, start offset, length, token ids) for each (id, text) row, in input order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("count", [0, 1, 99, 100, 101, 1234])
def test_range_reads_return_written_ids(planes, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(1 << 32, size=count, dtype=np.uint32)
    parts = np.split(ids, np.sort(rng.integers(count + 1, size=5)))
    reader = PlaneReader(io.BytesIO(serialize_parts(parts, PlaneLayout(100, planes))))
    assert reader.size == count
    for start, end in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(20, 2))).tolist(),
    ]:
        assert np.array_equal(reader.read(start, end - start), ids[start:end])
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_planes_are_standard_zstd_frames_and_compress_better_than_raw_ids():
    ids = np.random.default_rng(1).integers(50_000, size=1 << 16).astype("<u4")
    serialized = serialize_parts([ids], PlaneLayout())
    assert (
        zstandard.ZstdDecompressor().decompressobj().decompress(serialized)
        == ids.tobytes()[::4]
    )
    assert len(serialized) < 0.85 * len(zstandard.compress(ids.tobytes()))


def test_detects_corrupted_files():
    # These files are deliberately corrupted for the test.
    serialized = bytearray(
        serialize_parts(
            [np.random.default_rng(2).integers(999, size=500)], PlaneLayout()
        )
    )
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(serialized[:-1]))
    serialized[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(serialized)).read(0, 1)


def test_sample_corpus_round_trips_with_expected_token_ids(
    spark, medium_dir, byte_pair_file
):
    texts = read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    expected = expected_token_rows(byte_pair_file, sorted(collect_rows(texts)))
    assert_same_rows(
        queries.token_store_digests(spark, medium_dir),
        [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected],
    )


def test_edge_case_rows_are_stored_in_order_and_readable_without_spark(
    spark, tmp_path, byte_pair_file
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 400_000)]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    rows += [(2**40, "again")] * 50 + [(None, "nameless")]
    shuffled = create_df(
        spark, "doc_id long, text string", random.Random(4).sample(rows, len(rows))
    )
    documents = with_conflicting_columns(
        shuffled.repartition(5), "shard file offset ids start n_tokens"
    )
    path = tmp_path / "with space"
    layout = PlaneLayout(1000, "bit")
    write_token_store(documents, str(path), BytePairEncoder(byte_pair_file), 0, layout)

    expected = expected_token_rows(byte_pair_file, rows)
    stored_ids = []
    files = sorted((path / "planes").iterdir())
    for reader in (PlaneReader(io.BytesIO(file.read_bytes())) for file in files):
        stored_ids += reader.read(0, reader.size).tolist()
    assert len(files) > 1 and stored_ids == [
        token_id for *_, ids in expected for token_id in ids
    ]

    # Simulate a partial file left behind by a task whose executor was lost.
    Path(path / "planes" / "shard-0000000-abandoned.planes").write_bytes(b"half a file")
    assert_same_rows(read_token_store(spark, str(path)), expected)


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, byte_pair_file):
    write_args = (
        create_documents_df(spark, []),
        str(tmp_path),
        BytePairEncoder(byte_pair_file),
        0,
    )
    with pytest.raises(AnalysisException):
        read_token_store(spark, str(tmp_path))
    write_token_store(*write_args)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*write_args)
