"""Exact top-k inner product search, using score-at-a-time evaluation over an impact-ordered index.

Rows are hash-partitioned into shards of bounded size. Each shard has one posting list per dimension and sign, split into
segments of equal quantized impact. A query scans segments in descending order of score contribution until the score
bounds leave only a few top-k candidates, and then rescores those exactly (based on Anh and Moffat, "Pruned query
evaluation using pre-computed impacts", 2006).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.batches import make_list_array, sizes_to_offsets
from reelwright.operators.columns import named
from reelwright.scratch import materialize

QUANTIZATION_SCALE = 1024
# Impacts are quantized on a log scale so that a few outliers don't reduce the resolution of all other components.
IMPACT_LEVELS = 64
# Approximate number of vector components per shard and of queries per block.
SHARD_COMPONENTS, BLOCK_QUERIES = 2**19, 2048
# Stop scanning once at most this fraction of a shard's rows are candidates, since rescoring them is then cheaper.
RESCORE_FRACTION = 1 / 16

# Inner products fit in 64 bits as long as squared norms stay below this limit.
_MAX_SQUARED_NORM = 2.0**62
# Fractions of a query's postings after which the early-stop condition is checked.
_EARLY_STOP_CHECKPOINTS = (0.1, 0.25, 0.4, 0.55, 0.7, 0.85, 1.0)
_PACKED_SCHEMA = "ids array<bigint>, components array<bigint>"
_SHARD_SCHEMA = f"shard bigint, {_PACKED_SCHEMA}, postings array<int>, sizes array<bigint>, lows array<bigint>, highs array<bigint>"


def _quantize_vectors(
    rows: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    scaled = F.transform(
        named(vector_column).cast("array<double>"), lambda component: component * scale
    )
    vectors_df = rows.select(
        named(id_column).cast("bigint").alias("id"), scaled.alias("vector")
    )
    # This also rejects null components (the sum becomes null) and NaN (Spark orders it above all numbers).
    is_valid = (
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_SQUARED_NORM
    )
    floored = F.transform("vector", lambda component: F.floor(component))
    return vectors_df.filter(F.col("id").isNotNull() & is_valid).withColumn(
        "vector", floored
    )


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their zero-padded vectors."""
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), 1 + sizes.max(initial=1)), np.int64)
    matrix[:, 0] = rows["id"].to_numpy()
    matrix[:, 1:][np.arange(matrix.shape[1] - 1) < sizes[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    matrix = matrix[np.lexsort(matrix.T[::-1])]
    ids, first_indices = np.unique(matrix[:, 0], return_index=True)
    return ids, matrix[first_indices, 1:]


def _make_single_row_table(rows: pa.Table, key: str, **arrays: np.ndarray) -> pa.Table:
    list_columns = {
        name: make_list_array([array.size], array.ravel())
        for name, array in arrays.items()
    }
    return pa.table({key: rows[key][:1], **list_columns})


def _pack_block(rows: pa.Table) -> pa.Table:
    ids, vectors = _to_padded_matrix(rows)
    return _make_single_row_table(rows, "block", ids=ids, components=vectors)


def _build_shard(rows: pa.Table) -> pa.Table:
    """Build one shard. Segments are ordered by dimension, sign and descending impact, and store their min and max values."""
    ids, vectors = _to_padded_matrix(rows)
    row_indices, dimensions = np.nonzero(vectors)
    values = vectors[row_indices, dimensions]
    log_bounds = np.log(1.01 * np.abs(vectors).max(axis=0, initial=1))
    impacts = (np.log(np.abs(values)) / log_bounds[dimensions] * IMPACT_LEVELS).astype(
        np.int64
    )
    segments = (
        (2 * dimensions + (values < 0)) * IMPACT_LEVELS + IMPACT_LEVELS - 1 - impacts
    )
    sizes = np.bincount(segments, minlength=2 * vectors.shape[1] * IMPACT_LEVELS)
    lows = np.zeros_like(sizes)
    highs = np.zeros_like(sizes)
    lows[segments] = highs[segments] = values
    np.minimum.at(lows, segments, values)
    np.maximum.at(highs, segments, values)
    postings = row_indices[np.argsort(segments, kind="stable")].astype(np.int32)
    return _make_single_row_table(
        rows,
        "shard",
        ids=ids,
        components=vectors,
        postings=postings,
        sizes=sizes,
        lows=lows,
        highs=highs,
    )


class Shard:
    """A searchable in-memory shard, loaded from one row of the index table."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.ids = row["ids"]
        self._postings = row["postings"].astype(np.intp)
        self.vectors = row["components"].reshape(len(self.ids), -1)
        self._shape = (self.vectors.shape[1], 2, IMPACT_LEVELS)
        self._sizes = row["sizes"]
        self._offsets = sizes_to_offsets(row["sizes"])
        self._lows = row["lows"].astype(float)
        self._highs = row["highs"].astype(float)

    def possible_members(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Return candidate row indices guaranteed to include the top `k` and any ties, and the number of postings read."""
        n_rows = len(self.ids)
        candidates, n_read = np.arange(n_rows), 0
        weights = np.repeat(query, 2 * IMPACT_LEVELS)
        # Upper bound on each segment's contribution to the score of any of its rows.
        segment_bounds = np.maximum(weights * self._lows, weights * self._highs)
        active_segments = np.flatnonzero(segment_bounds)
        scan_order = active_segments[
            np.argsort(-np.abs(segment_bounds[active_segments]), kind="stable")
        ]
        scan_offsets = sizes_to_offsets(self._sizes[scan_order])
        tolerance = 1e-12 * np.abs(segment_bounds).sum()

        score_bounds = np.zeros(n_rows)
        unread_bounds = segment_bounds.copy()
        for segments in np.split(
            scan_order,
            np.searchsorted(
                scan_offsets,
                np.multiply(_EARLY_STOP_CHECKPOINTS[:-1], scan_offsets[-1]),
            ),
        ):
            if len(candidates) <= max(k, RESCORE_FRACTION * n_rows):
                break
            segments = np.sort(segments)
            postings = self._members(segments)
            score_bounds += np.bincount(
                postings,
                np.repeat(segment_bounds[segments], self._sizes[segments]),
                n_rows,
            )
            unread_bounds[segments], n_read = 0, n_read + len(postings)
            # A row is in at most one segment per dimension, and the minimum of any k exact scores is a lower bound on the k-th best.
            max_remaining = (
                unread_bounds.reshape(self._shape).max(axis=(1, 2), initial=0).sum()
            )
            threshold = (
                self.vectors[np.argpartition(score_bounds, -k)[-k:]] @ query
            ).min()
            candidates = np.flatnonzero(
                score_bounds + max_remaining + tolerance >= threshold
            )
        return candidates, n_read

    def _members(self, segments: np.ndarray) -> np.ndarray:
        """Return the postings of `segments`, which must be sorted. Contiguous segments are read as a single slice."""
        starts, ends = self._offsets[segments], self._offsets[segments + 1]
        gaps = np.flatnonzero(starts[1:] != ends[:-1])
        starts, ends = (
            np.append(starts[:1], starts[gaps + 1]).tolist(),
            np.append(ends[gaps], ends[-1:]).tolist(),
        )
        return np.concatenate(
            [
                self._postings[:0],
                *(self._postings[start:end] for start, end in zip(starts, ends)),
            ]
        )

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows."""
        resized_query = np.zeros(self.vectors.shape[1], np.int64)
        resized_query[: len(query)] = query[: len(resized_query)]
        candidates, _ = self.possible_members(resized_query, k)
        scores = self.vectors[candidates] @ resized_query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            row = {
                name: batch[name][row_index].values.to_numpy()
                for name in batch.schema.names
            }
            shard, query_ids = Shard(row), row["query_ids"]
            ids, scores = zip(
                *(
                    shard.best(query, k)
                    for query in row["queries"].reshape(len(query_ids), -1)
                )
            )
            hit_query_ids = np.repeat(query_ids, len(ids[0]))
            yield pa.record_batch(
                {
                    "query_id": hit_query_ids,
                    "id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(n_partitions - 1).cast("bigint"))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index, reusable across searches. `shards` is a materialized table with one row per shard."""

    shards: DataFrame
    n_shards: int
    scale: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own: bool = True,
    ) -> DataFrame:
        """Return the top `k` rows per query (all rows if there are fewer) as `query_id`, 1-based `rank`, `id` and `score`.

        Ties are broken by ascending id. `skip_own` excludes the row with the query's own id. Queries are validated and
        quantized as in `build_index`, then joined to the shards in blocks to bound the size of both sides in each task.
        """
        n_blocks = math.ceil(max(queries.count(), 1) / BLOCK_QUERIES)
        vectors_df = _quantize_vectors(
            queries, id_column, vector_column, self.scale
        ).withColumn("block", _hash_partition_id(n_blocks))
        blocks_df = vectors_df.groupBy("block").applyInArrow(
            _pack_block, f"block bigint, {_PACKED_SCHEMA}"
        )
        query_side_df = blocks_df.toDF("block", "query_ids", "queries").withColumn(
            "shard", _explode_partition_ids(self.n_shards)
        )
        index_side_df = self.shards.withColumn(
            "block", _explode_partition_ids(n_blocks)
        )
        # This stage is compute-heavy relative to its input size, so set the partition count instead of relying on AQE.
        n_partitions = min(
            self.n_shards * n_blocks,
            64 * queries.sparkSession.sparkContext.defaultParallelism,
        )
        query_side_df, index_side_df = (
            df.repartition(n_partitions, "shard", "block")
            for df in (query_side_df, index_side_df)
        )
        joined_df = index_side_df.join(
            query_side_df.hint("merge"), ["shard", "block"]
        ).drop("shard", "block")

        hits_df = joined_df.mapInArrow(
            partial(_search_shards, k + skip_own),
            "query_id bigint, id bigint, score bigint",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        filtered_df = hits_df.filter("id <> query_id") if skip_own else hits_df
        return filtered_df.select("query_id", rank.alias("rank"), "id", "score").filter(
            F.col("rank") <= k
        )


def build_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = QUANTIZATION_SCALE,
    shard_components: int = SHARD_COMPONENTS,
) -> ImpactIndex:
    """Build an index over `rows`, quantizing each component x to the integer floor(`scale` * x).

    A row is skipped if its id or vector is null, if a component is null or not finite, or if its norm is so large
    (2^31 after scaling) that scores could overflow 64 bits. Short or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored, and empty input
    produces an index that returns no results.
    """
    n_rows, n_dims = rows.agg(
        F.count("*"), F.max(F.size(named(vector_column).cast("array<double>")))
    ).first()
    n_shards = math.ceil(max(n_rows, 1) * max(n_dims or 0, 1) / shard_components)
    vectors_df = _quantize_vectors(rows, id_column, vector_column, scale).withColumn(
        "shard", _hash_partition_id(n_shards)
    )
    shards_df = vectors_df.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    # Each shard is several megabytes, so use single-row row groups to have tasks write and read one shard at a time.
    return ImpactIndex(materialize(shards_df, group_rows=1), n_shards, scale)
