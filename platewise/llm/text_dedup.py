"""Near-duplicate text detection using a Chosen Path similarity join on MinHash sketches.

1. Compute a sketch for every text and deduplicate documents with identical shingle sets.
2. Build the ``chosen_path`` trees to bucket similar documents together.
3. Verify each document against its top one or two candidates. This takes linear work and already
   connects dense duplicate clusters of any size.
4. Compare exhaustively within leaves, and documents in dense clusters against their nodes. Skip
   only pairs connected in step 3 and documents that provably have no other match (``crowds``).

Sketches are only used to generate candidates. Every edge is verified on the full shingle sets.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platewise.llm.arrays import mix_bits, slice_by_size
from platewise.llm.chosen_path import ChosenPathConfig, build_trees
from platewise.llm.crowds import build_candidate_buckets
from platewise.llm.frames import (
    map_groups,
    deduplicate_by_id,
    sanitize_text,
    with_computed_columns,
)
from platewise.llm.shingles import (
    count_matching_tokens,
    minwise_tokens,
    shingle_sets,
    unpack_sketches,
)
from platewise.llm.tiles import (
    connected_groups,
    split_tile_sides,
    into_tiles,
    intersection_sizes,
)
from platewise.operators.components import connected_components
from platewise.operators.joins import lookup_join
from platewise.sources.scratch import materialize

# Maximum shingles per verification group. Very large documents can exceed this limit.
CHECK_SHINGLES = 1 << 20
_LEAVES_PER_BLOCK = 4


def near_duplicates(
    documents: DataFrame,
    join: ChosenPathConfig = ChosenPathConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id, with ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words never match. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the text with the lowest hash. Other columns are ignored.
    """
    texts = documents.select(
        col(id_col).cast("bigint").alias("id"), sanitize_text(text_col)
    )
    texts = texts.toDF("id", "text")
    sketches = materialize(_compute_sketches(texts, join))
    distinct_sets = materialize(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "sketch")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    components = _find_components(distinct_sets, texts, join).toDF("id", "component")

    component_lookup = (
        distinct_sets.join(components, "id", "left")
        .where((col("copies") > 1) | col("component").isNotNull())
        .select("fingerprint", coalesce("component", "id").alias("component"))
    )
    component = coalesce("component", "id")
    return lookup_join(
        sketches.drop("sketch"), component_lookup, "fingerprint", "left"
    ).select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (col("id") == component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    join: ChosenPathConfig = ChosenPathConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document kept by ``near_duplicates``, with all input columns.

    Ties between rows with the same id and text are broken by the lowest full-row hash.
    """
    kept_ids = (
        near_duplicates(documents, join, id_col, text_col).where("kept").select(id_col)
    )
    tiebreaker = array(
        xxhash64(sanitize_text(text_col)), xxhash64(struct("*").cast("string"))
    )
    deduplicated = deduplicate_by_id(documents, id_col, tiebreaker)
    return deduplicated.join(kept_ids, id_col, "left_semi").to(documents.schema)


def _compute_sketches(texts: DataFrame, join: ChosenPathConfig) -> DataFrame:
    shingle_words = join.shingle_words
    num_tokens = join.tokens
    seed = join.seed

    def sketch_batch(batch: pa.Array):
        sets = shingle_sets(batch, shingle_words)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        sketches = [row.tobytes() for row in minwise_tokens(sets, num_tokens, seed)]
        return sets.lengths, fingerprints, sketches

    versioned = texts.withColumn("version", xxhash64("text"))
    schema = "n_shingles bigint, fingerprint binary, sketch binary"
    sketched = with_computed_columns(versioned, col("text"), sketch_batch, schema).drop(
        "text"
    )
    return deduplicate_by_id(sketched, "id", col("version")).drop("version")


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    node_assignments = build_trees(distinct_sets.select("id", "sketch"), join)
    # Shuffle the corpus only once, to materialize the texts that may need verification.
    candidate_ids = node_assignments.select("id").distinct().hint("shuffle_hash")
    texts = materialize(
        deduplicate_by_id(texts.join(candidate_ids, "id"), "id", xxhash64("text"))
    )

    components = materialize(
        connected_components(
            _confirm(_top_candidate_pairs(node_assignments), texts, join)
        )
    )
    buckets = build_candidate_buckets(node_assignments, components, texts, join)
    remaining_edges = _confirm(
        _unresolved_candidate_groups(buckets, distinct_sets, join), texts, join
    )
    return connected_components(components.union(remaining_edges))


def _top_candidate_pairs(node_assignments: DataFrame) -> DataFrame:
    """Pair each document with its best candidate and its best earlier one, as groups of two."""
    best_candidates = []
    for candidate_col in ("closest", "earlier"):
        agreement = col(f"{candidate_col}_agreement")
        best_candidates.append(
            F.max(when(agreement > 0, struct(agreement, candidate_col)))[candidate_col]
        )
    return (
        node_assignments.groupBy("id")
        .agg(array_compact(array(*best_candidates)).alias("partners"))
        .withColumn("partner", explode("partners"))
        .select(sort_array(array("id", "partner")).alias("pair"))
        .select(xxhash64("pair").alias("group"), explode("pair").alias("id"))
    )


def _unresolved_candidate_groups(
    buckets: DataFrame, distinct_sets: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return size-bounded groups covering each bucket's candidate pairs that are not yet connected."""
    min_agreement = join.min_agreement
    max_shingles = CHECK_SHINGLES

    def find_candidates(tile: pa.RecordBatch):
        ids, component_ids, sizes = (
            tile[name].to_numpy() for name in ("id", "kin", "n_shingles")
        )
        tokens, (left, right) = unpack_sketches(tile["sketch"]), split_tile_sides(
            tile["side"].to_numpy()
        )
        is_candidate = np.zeros((len(ids), len(ids)), bool)
        is_candidate[np.ix_(left, right)] = (
            count_matching_tokens(tokens[left], tokens[right]) >= min_agreement
        )
        for group in connected_groups(
            is_candidate & (component_ids != component_ids[:, None])
        ):
            for members in _split_oversized_group(
                group[np.argsort(ids[group])], sizes, max_shingles
            ):
                group_id = mix_bits(~ids[members].view(np.uint64)).sum().view(np.int64)
                yield np.full(len(members), group_id), ids[members]

    tiles = into_tiles(buckets, _LEAVES_PER_BLOCK * join.leaf_size)
    tile_sketches = tiles.join(distinct_sets, "id").select(
        "tile", "side", "id", "kin", "n_shingles", "sketch"
    )
    return map_groups(
        tile_sketches, ["tile"], find_candidates, "group bigint, id bigint"
    )


def _split_oversized_group(
    group: np.ndarray, sizes: np.ndarray, max_shingles: int
) -> Iterator[np.ndarray]:
    """Yield the group or, if it has too many shingles, subgroups that cover all its pairs."""
    chunks = [group[span] for span in slice_by_size(sizes[group], max_shingles // 2)]
    return map(np.concatenate, itertools.combinations(chunks, min(2, len(chunks))))


def _confirm(groups: DataFrame, texts: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Verify each group by exact Jaccard similarity and return minimal edges connecting the matches."""
    shingle_words = join.shingle_words
    threshold = Fraction(join.threshold).limit_denominator(10**6)

    def verify_group(group: pa.RecordBatch):
        ids = group["id"].to_numpy()
        sets = shingle_sets(group["text"], shingle_words)
        intersections = intersection_sizes(sets)
        unions = sets.lengths + sets.lengths[:, None] - intersections
        is_match = intersections * threshold.denominator >= unions * threshold.numerator
        for component in connected_groups(is_match):
            # The edges are independent of row order, so task retries are deterministic.
            yield ids[component], np.full(len(component), ids[component].min())

    return map_groups(
        groups.distinct().join(texts, "id"),
        ["group"],
        verify_group,
        "a bigint, b bigint",
    )
