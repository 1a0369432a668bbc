"""Euclidean nearest neighbour search using binary quantization and exact reranking.

Query batches are paired with index shards in tiles of bounded size. Each task estimates all
distances in a tile from the codes, and computes exact distances only for candidates that the error
bounds cannot prune. Each tile returns its top ``k`` per query, which are merged into the result.
"""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from platewise.llm.arrays import Ragged, mark_run_starts
from platewise.llm.bit_codes import Codes, code_bits, encode, rotate
from platewise.llm.frames import map_groups, deduplicate_by_id, with_computed_columns
from platewise.llm.vectors import (
    group_indices_by_length,
    to_matrix,
    l2_norms,
    normalise_rows,
    valid_vector_or_null,
)
from platewise.operators.sizes import replicate_across_tiles
from platewise.sources.files import Folder
from platewise.sources.scratch import materialize

# Number of distance estimates or difference vector components that a task processes at a time.
_WORKING_CELLS = 1 << 18
_QUANTIZER_FILE = "quantizer.json"


@dataclass(frozen=True)
class Quantizer:
    """Quantization parameters: a centroid for each vector length, and the rotation settings."""

    centres: dict[int, np.ndarray]
    min_bits: int
    seed: int

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance and rotated unit direction from the centroid."""
        dims = vectors.shape[1]
        residuals = vectors - self.centres[dims]
        return l2_norms(residuals), rotate(
            normalise_rows(residuals), code_bits(dims, self.min_bits), self.seed
        )


@dataclass(frozen=True)
class BitIndex:
    """A table of ``id``, ``vector``, ``code``, ``radius`` and ``alignment``, and its quantizer."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 256,
    seed: int = 0,
) -> BitIndex:
    """Index all valid vectors. The only fitted parameter is the mean, computed over all rows.

    Drops null and zero vectors, vectors with a null or non-finite component, and rows with a null
    id. Duplicate ids are deduplicated, keeping the vector with the lowest hash.
    """
    vectors = _select_valid_vectors(embeddings, id_col, vector_col)
    means = (
        vectors.select(size("vector").alias("dims"), posexplode("vector"))
        .groupBy("dims", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("dims")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"])
    )
    centres = {
        dims: _truncate_precision(np.array(mean)) for dims, mean in means.collect()
    }
    quantizer = Quantizer(centres, min_bits, seed)

    def quantize(batch: pa.Array):
        codes, (radii, alignments) = np.empty(len(batch), object), np.empty(
            (2, len(batch))
        )
        for indices in group_indices_by_length(batch):
            radii[indices], directions = quantizer.split(to_matrix(batch.take(indices)))
            packed, alignments[indices] = encode(directions)
            codes[indices] = [code.tobytes() for code in packed]
        return codes, radii, alignments

    schema = "code binary, radius double, alignment float"
    quantized = with_computed_columns(
        vectors, col("vector"), quantize, schema, _WORKING_CELLS
    )
    return BitIndex(materialize(quantized), quantizer)


def write_index(index: BitIndex, path: str) -> None:
    """Write the index to a new directory so later applications can search without rebuilding it."""
    index.rows.write.parquet(f"{path}/rows")
    quantizer_json = json.dumps(asdict(index.quantizer), default=np.ndarray.tolist)
    Folder(index.rows.sparkSession, path).create_text(_QUANTIZER_FILE, quantizer_json)


def read_index(spark: SparkSession, path: str) -> BitIndex:
    """Load a saved index. Raises ``FileNotFoundError`` if it was not completely written."""
    quantizer_json = Folder(spark, path).read_text(_QUANTIZER_FILE)
    if quantizer_json is None:
        raise FileNotFoundError(f"{path} holds no complete index")
    params = json.loads(quantizer_json)
    centres = {
        int(dims): np.array(centre) for dims, centre in params.pop("centres").items()
    }
    return BitIndex(spark.read.parquet(f"{path}/rows"), Quantizer(centres, **params))


def nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    confidence: float = 3.0,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each valid query's top ``k`` neighbours: ``query_id``, ``rank``, id and ``score``.

    ``score`` is the exact distance in double precision, and ties are broken by smallest id. Only
    vectors of the query's length are candidates; if there are fewer than ``k``, all are returned.
    A neighbour is missed only if its estimate is off by more than ``confidence`` standard errors
    (about 1 in 700 at 3). Each side of a tile holds about ``block_values`` components.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = materialize(_select_valid_vectors(queries, id_col, vector_col))
    quantizer = index.quantizer
    num_batches = _count_blocks(queries, block_values)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _count_blocks(index.rows, block_values), math.ceil(parallelism / num_batches)
    )

    def search_tile(tile: pa.RecordBatch):
        query_rows = tile.filter(tile["code"].is_null())
        index_rows = tile.filter(tile["code"].is_valid())
        if len(query_rows) and len(index_rows):
            shard = _Shard(index_rows, k, confidence, exclude_own_id)
            chunk_size = max(1, _WORKING_CELLS // len(index_rows))
            for start in range(0, len(query_rows), chunk_size):
                chunk = query_rows.slice(start, chunk_size)
                yield shard.search(
                    chunk["id"].to_numpy(), to_matrix(chunk["vector"]), quantizer
                )

    index_shards = replicate_across_tiles(
        index.rows, "id", ("shard", num_shards), ("batch", num_batches)
    )
    query_batches = replicate_across_tiles(
        queries, "id", ("batch", num_batches), ("shard", num_shards)
    )
    tiles = index_shards.unionByName(query_batches, allowMissingColumns=True)
    schema = "query_id bigint, id bigint, score double"
    candidates = map_groups(
        tiles.withColumn("dims", size("vector")),
        ["dims", "shard", "batch"],
        search_tile,
        schema,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.where(col("rank") <= k)


def measured_recall(index: BitIndex, queries: DataFrame, **options) -> float | None:
    """Return the recall of a search with these options, or None if there are no true neighbours.

    The ground truth comes from an exhaustive search, so pass only a small set of queries.
    """
    approximate = nearest_neighbours(index, queries, **options).drop("rank", "score")
    exact = nearest_neighbours(index, queries, **options | {"confidence": 1e30})
    with_hits = exact.join(
        approximate.withColumn("hit", lit(1)), approximate.columns, "left"
    )
    return with_hits.agg(try_divide(count("hit"), count("*"))).first()[0]


class _Shard:
    """The in-memory index shard for one tile."""

    def __init__(
        self, rows: pa.RecordBatch, k: int, confidence: float, exclude_own_id: bool
    ):
        self._ids = rows["id"].to_numpy()
        self._radii = rows["radius"].to_numpy()
        self._vectors = to_matrix(rows["vector"])
        packed = Ragged.of_bytes(rows["code"]).values.reshape(len(rows), -1)
        self._codes = Codes.of(packed, rows["alignment"].to_numpy())
        self._k = k
        self._confidence = confidence
        self._exclude_own_id = exclude_own_id

    def search(self, query_ids: np.ndarray, queries: np.ndarray, quantizer: Quantizer):
        """Return query ids, neighbour ids and distances for each query's top k in this shard."""
        query_indices, vector_indices = self.contenders(query_ids, queries, quantizer)
        distances = self._distances(queries, query_indices, vector_indices)
        order = np.lexsort((self._ids[vector_indices], distances, query_indices))
        by_query = Ragged(
            order,
            np.append(
                np.flatnonzero(mark_run_starts(query_indices)), len(query_indices)
            ),
        )
        top_k = order[by_query.positions() < self._k]
        return (
            query_ids[query_indices[top_k]],
            self._ids[vector_indices[top_k]],
            distances[top_k],
        )

    def contenders(
        self, query_ids: np.ndarray, queries: np.ndarray, quantizer: Quantizer
    ):
        """Return the (query, vector) index pairs not pruned by error bounds, ordered by query."""
        radii, directions = quantizer.split(queries)
        cosines, errors = self._codes.estimate(directions)
        scale = 2 * radii[:, None] * self._radii
        squared_estimates = (radii[:, None] - self._radii) ** 2 + scale * (1 - cosines)
        is_eligible = ~(self._exclude_own_id & (query_ids[:, None] == self._ids))
        squared_estimates[~is_eligible] = np.inf

        # Compute exact distances for the estimated top k; the largest is the pruning threshold.
        k = min(self._k, len(self._ids))
        query_indices = np.repeat(np.arange(len(query_ids)), k)
        estimated_top_k = np.argpartition(squared_estimates, k - 1, axis=1)[
            :, :k
        ].ravel()
        thresholds = (
            self._distances(queries, query_indices, estimated_top_k)
            .reshape(-1, k)
            .max(axis=1)
        )
        lower_bounds = squared_estimates - self._confidence * scale * errors
        is_pruned = lower_bounds > thresholds[:, None] ** 2 * (1 + 1e-9)
        is_pruned[query_indices, estimated_top_k] = False
        return np.nonzero(is_eligible & ~is_pruned)

    def _distances(
        self, queries: np.ndarray, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(query_indices))
        chunk_size = max(1, _WORKING_CELLS // queries.shape[1])
        for start in range(0, len(query_indices), chunk_size):
            chunk = slice(start, start + chunk_size)
            distances[chunk] = l2_norms(
                queries[query_indices[chunk]] - self._vectors[vector_indices[chunk]]
            )
        return distances


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    valid_vectors = vectors.where(valid_vector_or_null("vector").isNotNull())
    return deduplicate_by_id(valid_vectors, "id", xxhash64("vector"))


def _truncate_precision(values: np.ndarray) -> np.ndarray:
    """Drop the low-order mantissa bits, which vary with summation order across tasks."""
    mantissas, exponents = np.frexp(np.nan_to_num(values))
    return np.ldexp(np.trunc(mantissas * 2**20) / 2**20, exponents)


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    # Add a fixed per-row overhead for the code and scalar columns.
    total_values = vectors.agg(F.sum(size("vector") + 16)).first()[0]
    return math.ceil((total_values or 1) / block_values)
