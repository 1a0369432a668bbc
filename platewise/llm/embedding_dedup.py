"""Cluster near-duplicate embeddings using a similarity join on spherical-cap filters.

Exact duplicates are collapsed first. The remaining vectors are joined on the filters they match,
and candidate pairs are verified in double precision. A similar pair shares many filter buckets but
is counted only in the largest. Most members of a dense cluster have the same largest bucket, their
primary bucket (``home``), so the cluster is compared there once and skipped in its other buckets.
Comparisons within the bucket's *core* are skipped too: vectors within half the threshold angle of
the centroid are guaranteed to match each other.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from platewise.llm.arrays import Ragged
from platewise.llm.cap_filters import CapFilters
from platewise.llm.frames import map_groups, deduplicate_by_id, with_computed_columns
from platewise.llm.tiles import (
    connected_groups,
    split_tile_sides,
    into_tiles,
    intersection_sizes,
)
from platewise.llm.vectors import (
    group_indices_by_length,
    normalise_vector,
    to_matrix,
    normalise_rows,
    valid_vector_or_null,
)
from platewise.operators.components import connected_components
from platewise.operators.joins import lookup_join
from platewise.sources.scratch import materialize

_ROUNDING_MARGIN = 1e-9


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return one row per integer id, with ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same dimension and non-null label (ignored if ``label_col`` is ``None``) are
    linked if their cosine similarity is at least ``threshold``. A pair exactly at the threshold is
    found with probability ``recall``, closer pairs with higher probability, and pairs below it
    never. ``n_links`` counts directly linked vectors. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked ``kept``.

    Null or zero vectors, and those with a null or non-finite element, are never linked. Rows with a
    null id are dropped, and repeated ids are deduplicated by keeping the lowest content hash. Other
    columns are ignored.
    """
    label = col(label_col) if label_col else lit(0)
    vectors = embeddings.select(
        col(id_col).cast("bigint").alias("id"),
        when(label.isNotNull(), valid_vector_or_null(vector_col)).alias("vector"),
        xxhash64(label, size(vector_col)).alias("space"),
    )
    hashes = [xxhash64(lit(salt), "space", "vector") for salt in range(2)]
    vectors = materialize(
        deduplicate_by_id(
            vectors.withColumn("fingerprint", array(*hashes)), "id", col("fingerprint")
        )
    )
    unique_vectors = materialize(
        vectors.where(col("vector").isNotNull())
        .groupBy("fingerprint", "space", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    filters = CapFilters.design(unique_vectors.count(), threshold, recall, seed)
    shared_filters = _assign_shared_filters(unique_vectors, filters)
    candidates = materialize(
        shared_filters.join(unique_vectors.drop("fingerprint"), "id")
    )
    cores = _find_bucket_cores(
        candidates.where(4 * col("crowd") > block_rows), threshold
    )
    matches = materialize(
        _verify_candidates(candidates, cores, threshold, block_rows).union(cores)
    )

    components = connected_components(matches.select("id", "anchor")).toDF(
        "id", "component"
    )
    duplicates = (
        unique_vectors.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
            coalesce("component", "id").alias("component"),
        )
        .where(col("links") > 0)
    )
    component_id = coalesce("component", "id")
    return lookup_join(
        vectors.select("id", "fingerprint"), duplicates, "fingerprint", "left"
    ).select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )


def _assign_shared_filters(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Return each vector's shared ``buckets``, largest first, and the largest size as ``crowd``."""

    def match_filters(batch: pa.Array):
        row_indices, filter_ids = [], []
        for rows in group_indices_by_length(batch):
            matched_rows, matched_filters = filters.passed(to_matrix(batch.take(rows)))
            row_indices.append(rows[matched_rows])
            filter_ids.append(matched_filters)
        row_indices = np.concatenate(row_indices)
        filter_ids = np.concatenate(filter_ids)
        counts = np.bincount(row_indices, minlength=len(batch))
        return [
            Ragged.of_lengths(filter_ids[np.argsort(row_indices)], counts).to_lists()
        ]

    postings = materialize(
        with_computed_columns(
            vectors, col("vector"), match_filters, "filters array<bigint>", 1 << 18
        )
        .withColumn("filter", explode("filters"))
        .select(xxhash64("space", "filter").alias("bucket"), "id")
    )
    bucket_sizes = postings.groupBy("bucket").count().where(col("count") > 1)
    sorted_buckets = sort_array(collect_list(struct("count", "bucket")), asc=False)
    shared_postings = lookup_join(postings, bucket_sizes, "bucket")
    max_size = F.max("count").alias("crowd")
    return shared_postings.groupBy("id").agg(
        sorted_buckets["bucket"].alias("buckets"), max_size
    )


def _find_bucket_cores(candidates: DataFrame, threshold: float) -> DataFrame:
    """Find the vectors near the centroid of their primary bucket.

    ``links`` counts a vector's matches within that core, and ``anchor`` is the core's smallest id.
    """
    bucketed = candidates.withColumns(
        {"home": col("buckets")[0], "vector": normalise_vector("vector")}
    )
    centroids = (
        bucketed.select("home", posexplode("vector"))
        .groupBy("home", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("home")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("totals"))
        .select("home", normalise_vector("totals").alias("centre"))
    )
    products = zip_with("vector", "centre", lambda x, y: x * y)
    cosine = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    members = materialize(
        lookup_join(bucketed, centroids, "home")
        .where(cosine >= half_angle_cosine)
        .select("home", "id", "copies")
    )
    totals = members.groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("id").alias("anchor")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return lookup_join(members, totals, "home").select("id", link_count, "anchor")


def _verify_candidates(
    candidates: DataFrame, cores: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the verified match count (``links``) and a connected ``anchor`` per tile and vector."""

    def compare_tile(tile: pa.RecordBatch):
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors, (left, right) = normalise_rows(
            to_matrix(tile["vector"])
        ), split_tile_sides(tile["side"].to_numpy())
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[np.ix_(left, right)] = (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        np.fill_diagonal(adjacency, False)
        if adjacency.any():
            adjacency = (adjacency | adjacency.T) & (
                intersection_sizes(Ragged.of_lists(tile["elsewhere"])) == 0
            )
            for group in connected_groups(adjacency):
                yield ids[group], adjacency[group] @ copies, np.full(
                    len(group), ids[group].min()
                )

    # Pairs that share one of a vector's first ``prefix_length`` buckets are counted elsewhere.
    prefix_length = greatest("rank", col("anchor").isNotNull().cast("int"))
    members = materialize(
        candidates.join(cores, "id", "left")
        .select("*", posexplode("buckets").alias("rank", "bucket"))
        .select(
            "bucket",
            "id",
            prefix_length.alias("settled"),
            when(prefix_length > 0, col("buckets")[0]).alias("kin"),
            lit(False).alias("passive"),
        )
    )
    tiles = (
        into_tiles(members, block_rows)
        .join(candidates, "id")
        .withColumn("elsewhere", F.slice("buckets", 1, col("settled")))
        .select("tile", "space", "side", "id", "copies", "vector", "elsewhere")
    )
    return map_groups(
        tiles, ["tile", "space"], compare_tile, "id bigint, links bigint, anchor bigint"
    )
