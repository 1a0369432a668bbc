"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    row_number,
    sha2,
    size,
)

from platewise.llm.additive import AdditiveModel
from platewise.llm.byte_pairs import BytePairEncoder
from platewise.llm.embedding_dedup import embedding_duplicates
from platewise.llm.mixing import MixPlan, mix_sources, word_count
from platewise.llm.neighbours import build_index, nearest_neighbours
from platewise.llm.quality import fit_quality_model, score_quality
from platewise.llm.sentence_pieces import PieceModel, round_trip
from platewise.llm.tables import (
    BYTE_PAIR_MODEL,
    SENTENCE_PIECE_MODEL,
    read_labelled_corpus,
    read_corpus_table,
    tokenizer_file,
)
from platewise.llm.text_dedup import near_duplicates
from platewise.llm.token_store import read_token_store, write_token_store
from platewise.llm.toxicity import ToxicityChain, fit_toxicity_chain, score_toxicity
from platewise.sources.scratch import new_scratch_path

# Spam is an input to the toxicity classifier, but spam filtering is left to the quality model.
REJECTED_CATEGORIES = ("toxic",)


def is_held_out() -> Column:
    """Flag the 20% of documents whose quality labels are held out for testing."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def standard_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain that predicts spam (labelled as low quality) and then toxicity."""
    documents, labels = read_labelled_corpus(spark, data_dir)
    category_labels = labels.withColumn("spam", col("quality") == 0)
    return fit_toxicity_chain(documents, category_labels, ["spam", "toxic"])


def standard_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit a quality model on the labels that are not held out."""
    documents, labels = read_labelled_corpus(spark, data_dir)
    return fit_quality_model(documents, labels.where(~is_held_out()))


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix sized to the total word count, weighting sources 1, 2, 3, 1, ... in name order."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = (
        documents.select("source").distinct().withColumn("weight", source_index % 3 + 1)
    )
    return mix_sources(documents, weights, word_count(col("text")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words included in the mix."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).report()


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near-duplicates with the same label, and its group."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and spam scores, and whether it is rejected as toxic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chain = standard_toxicity_chain(spark, data_dir)
    scored = score_toxicity(documents, chain, REJECTED_CATEGORIES)
    return scored.select(
        "doc_id", col("rejected").alias("toxic"), "toxic_score", "spam_score"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(documents, standard_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = PieceModel(tokenizer_file(SENTENCE_PIECE_MODEL))
    return round_trip(read_corpus_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_store(
        documents, path, BytePairEncoder(tokenizer_file(BYTE_PAIR_MODEL)), end_id=0
    )
    stored_tokens = read_token_store(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest other vectors for each vector whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 100 == 0)
    neighbours = nearest_neighbours(build_index(embeddings), queries)
    return neighbours.sortWithinPartitions("query_id", "rank")
