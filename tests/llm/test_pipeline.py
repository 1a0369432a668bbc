"""Stage-by-stage tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from platewise.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_text_dedup import brute_force_dedup
from tests.support import create_df


def stage_results(spark, docs, data_dir: str, output_dir) -> list[list]:
    """Run the pipeline and return the input rows, followed by each stage's output rows."""
    results, columns = [docs.collect()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, medium_dir, piece_file
):
    sample = read_corpus_table(spark, medium_dir, "documents")
    long_text = " ".join(row.text for row in sample.where("doc_id < 400").collect())
    edge_cases = create_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]).withColumns(
        {"doc_id": -1 - col("doc_id"), "source": lit(None), "lang": lit(None)}
    )
    conflicting_names = "id score predicted rejected kept document ids"
    docs = with_conflicting_columns(
        sample.union(edge_cases).union(edge_cases), conflicting_names
    )
    raw, non_toxic, high_quality, deduped, mixed, encoded = stage_results(
        spark, docs, medium_dir, tmp_path
    )
    assert set(raw) > set(non_toxic) > set(high_quality) > set(deduped) > set(mixed)

    labels = {
        row.doc_id: row
        for row in read_corpus_table(spark, medium_dir, "labels").collect()
    }

    def count_misclassified(
        before: list, after: list, label: str, keep_value: int
    ) -> int:
        output_ids = {row.doc_id for row in after}
        labelled_ids = [row.doc_id for row in before if row.doc_id in labels]
        return sum(
            (doc_id in output_ids) != (labels[doc_id][label] == keep_value)
            for doc_id in labelled_ids
        )

    assert count_misclassified(raw, non_toxic, "toxic", 0) <= 3
    assert count_misclassified(non_toxic, high_quality, "quality", 1) <= 3
    expected_ids = [
        n
        for n, *_, is_kept in brute_force_dedup(
            {row.doc_id: row.text for row in high_quality}
        )
        if is_kept
    ]
    assert sorted(row.doc_id for row in deduped) == sorted(expected_ids)

    assert set(Counter(mixed).values()) <= {1, 2, 3} and len(mixed) > len(set(mixed))
    budget, sampled_words = (
        sum(len(words_of(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert (
        budget - max(len(words_of(row.text)) for row in deduped)
        < sampled_words
        <= budget
    )
    reference_tokenizer = SentencePieceProcessor(model_file=piece_file)
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(
        (row.doc_id, reference_tokenizer.encode(row.text, add_eos=True))
        for row in mixed
    )


@pytest.mark.usefixtures("piece_file")
def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        create_df(spark, SCHEMAS[name], []).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
        and result.isEmpty()
    )
