"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the data folder, whose labelled
documents train the classifiers. All stages except the last preserve their input columns. Each
result is checkpointed to Parquet, so executor loss recomputes at most one stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from platewise.llm import queries
from platewise.llm.quality import score_quality
from platewise.llm.sentence_pieces import PieceModel, encode_texts
from platewise.llm.stage_results import StageCheckpoints
from platewise.llm.tables import SENTENCE_PIECE_MODEL, read_corpus_table, tokenizer_file
from platewise.llm.text_dedup import drop_near_duplicates
from platewise.llm.toxicity import score_toxicity
from platewise.sources.scratch import create_temp_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the toxicity chain rejects. Null text is treated as empty."""
    chain = queries.standard_toxicity_chain(spark, sf_dir)
    scored = score_toxicity(
        _nest_input_columns(docs), chain, queries.REJECTED_CATEGORIES
    )
    return scored.where(~col("rejected")).select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality model rejects. Null text is treated as empty."""
    scored = score_quality(
        _nest_input_columns(docs), queries.standard_quality_model(spark, sf_dir)
    )
    return scored.where(col("predicted") == 1).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group, and all texts without words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents in mixture order, each up to three times, excluding texts without words."""
    return queries.standard_mix(docs).take(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as SentencePiece ``ids`` plus EOS and count them. Null is treated as empty."""
    encoded = encode_texts(docs, PieceModel(tokenizer_file(SENTENCE_PIECE_MODEL)))
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", drop_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data folder.

    Stages are checkpointed in ``work_dir``, and reruns skip the completed ones; use a new folder if
    the tables have changed. Without ``work_dir``, checkpoints last only until the application ends.
    """
    checkpoints = StageCheckpoints(
        spark, work_dir or create_temp_folder(spark, "pipeline"), str(sf_dir)
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a struct, so scores cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line; all tuning comes from the Spark configuration."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    parser.add_argument(
        "--work-dir", help="folder that keeps finished stages for a rerun"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.input, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
