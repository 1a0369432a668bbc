"""Tests that both encoders and the SentencePiece decoder match their reference libraries."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewise.llm import encoders, merges, queries
from platewise.llm.arrays import Ragged
from platewise.llm.byte_pairs import BytePairEncoder
from platewise.llm.sentence_pieces import (
    PieceModel,
    decode_ids,
    encode_texts,
    round_trip,
)
from platewise.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

CHARACTERS = "ab \n\t\r'.,1é×Ωж▁日😀\x00\x01  \U0001f9ff"
FRAGMENTS = [*CHARACTERS, "  ", " the", "ing", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def model(piece_file) -> PieceModel:
    return PieceModel(piece_file)


@pytest.fixture(scope="module")
def library(piece_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_file)


def generate_fuzz_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    return [
        *random_texts,
        *filter(None, EDGE_CASE_TEXTS),
        generate_text(rng, 2000),
        "ab" * 400,
        "=" * 999,
    ]


def encoded(encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts)).to_lists().to_pylist()


def test_sample_corpus_digests_match_sentencepiece(spark, medium_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_corpus_table(spark, medium_dir, "documents").collect():
        ids = library.encode(row.text, add_eos=True)
        digests = sha256_hex(" ".join(map(str, ids))), sha256_hex(library.decode(ids))
        expected.append((row.doc_id, len(ids), *digests))
    result = queries.sentence_piece_digests(spark, medium_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("longest_array_word", [0, 10_000])
def test_array_and_heap_merges_match_sentencepiece(
    monkeypatch, piece_file, library, longest_array_word
):
    monkeypatch.setattr(merges, "LONGEST_ARRAY_WORD", longest_array_word)
    texts = generate_fuzz_texts(1)
    assert encoded(PieceModel(piece_file), texts) == library.encode(texts)


def test_merges_apply_in_rank_order_with_leftmost_tie_break():
    table = merges.MergeTable({(1, 1): (5, 7), (1, 2): (0, 8), (7, 8): (9, 9)})
    words = Ragged.of_lengths(
        np.array([1, 1, 1, 1, 1, 2, 1, 1, 1, 2, 1], np.int32), [3, 3, 4, 1]
    )
    assert table.apply(words).tolist() == [7, -1, 1, 1, 8, -1, 9, -1, -1, -1, 1]


def test_word_cache_eviction_does_not_change_token_ids(
    monkeypatch, piece_file, library
):
    monkeypatch.setattr(encoders, "_MEMO_BYTES", 20_000)
    model = PieceModel(piece_file)
    for seed in (2, 3, 2):
        assert encoded(model, generate_fuzz_texts(seed)) == library.encode(
            generate_fuzz_texts(seed)
        )


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(4)
    edge_case_ids = [
        0,
        1,
        2,
        *library.encode(" \U0001f9ff a  "),
        *(3 + byte for byte in " é▁?".encode()),
    ]
    id_lists = [
        [
            rng.choice([*edge_case_ids, rng.randrange(259), rng.randrange(32_000)])
            for _ in range(size)
        ]
        for size in rng.choices(range(1, 9), k=5000)
    ]
    decoded = model.decode(Ragged.of_lists(pa.array(id_lists)))
    assert decoded.to_pylist() == library.decode(id_lists)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, model, library
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(5), 500_000), " " * 50_000]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "ids decoded"
    )
    expected_ids = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    result = decode_ids(
        encode_texts(documents.union(documents), model, add_start=True), model
    )
    assert result.columns == documents.columns
    assert_same_rows(
        result.select("doc_id", "ids", "decoded"),
        [(doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(expected_ids)]
        * 2,
    )


def test_handles_invalid_utf8_and_invalid_token_ids(spark, model, library):
    # This text is deliberately corrupted for the test.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert round_trip(invalid_utf8_df, model).first().decoded == "a\ufffdb"
    ids_df = create_df(spark, "ids array<long>", [(None,), ([],), ([None, -7, 2**40],)])
    decoded = [row.decoded for row in decode_ids(ids_df, model).collect()]
    assert decoded == ["", "", library.decode([library.unk_id()] * 3)]
    assert round_trip(create_documents_df(spark, []), model).collect() == []


def test_rejects_model_with_text_normalization(tmp_path, piece_file):
    # Append a synthetic normalizer setting that removes repeated spaces.
    modified_model_path = tmp_path / "changed.model"
    with open(piece_file, "rb") as original:
        modified_model_path.write_bytes(original.read() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="raw text"):
        PieceModel(str(modified_model_path))


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("file", ["byte_pair_file", "word_pair_file"])
def test_per_word_encoding_matches_full_text_encoding(request, file, special_as_text):
    path = request.getfixturevalue(file)
    reference = Tokenizer.from_file(path)
    encoder = BytePairEncoder(path, special_as_text)
    reference.encode_special_tokens = special_as_text
    for texts in (generate_fuzz_texts(6), generate_fuzz_texts(7), [""]):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoded(encoder, texts) == expected
