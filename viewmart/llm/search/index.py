"""Build and search a distributed pivot index.

Every vector is keyed by its nearest pivot and its distance to that pivot. Vectors are range
partitioned on this key into shards of bounded size, so a skewed pivot or a heavily duplicated vector
just uses more shards. Queries are packed into blocks the same way. Each block first searches its
nearest shard to get a score threshold per query, then searches only the shards whose upper bound
reaches that threshold. Data collected to the driver is bounded by the number of pivots.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    format_string,
    isnotnull,
    log1p,
    min_by,
    raise_error,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viewmart.llm.search.shards import (
    MIN_SCORE,
    OVERFLOW_MESSAGE,
    Packed,
    score_upper_bound,
    search_radius,
    search_shard,
)
from viewmart.operators.skew import salt, skew_join
from viewmart.sources.scratch import materialize

_ASSIGNED_VECTOR_SCHEMA = "vec_id long, vector array<long>, pivot long, distance double"
_SHARD_SCHEMA = (
    "pivot long, inner double, outer double, longest double, shard long, content binary"
)
_SAMPLES_PER_PIVOT = 32
_KMEANS_ITERATIONS = 5
_RINGS_PER_LOG_UNIT = 256


def quantise(df: DataFrame, scale: float = 64) -> DataFrame:
    """Convert ``vec_id, embedding`` to ``vec_id, vector`` with ``floor(scale * x)`` for each x.

    Rows are dropped if the id, the vector or a component is null, or a component is not finite.
    A scaled component that overflows 64 bits raises an error. Rows are deduplicated by id, keeping
    the smallest vector. Other columns are ignored.
    """

    def quantise_component(component: Column) -> Column:
        value = component.cast("double") * scale
        message = format_string("a component of vector %s overflows 64 bits", "vec_id")
        return when(F.abs(value) < 2.0**63, floor(value)).otherwise(
            raise_error(message)
        )

    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_df = df.filter(isnotnull("vec_id") & is_finite)
    vector = transform("embedding", quantise_component)
    quantised_df = valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))
    return quantised_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors with unique ids. Shorter vectors are padded with zeros."""

    pivots: np.ndarray
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, shard_vectors: int = 4096
    ) -> "PivotIndex":
        """Index ``vec_id, vector`` rows. Pivots are k-means centroids, fit on 32 samples each."""
        count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
        n_pivots = min(count // shard_vectors + 1, max_pivots)
        sample_table = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(n_pivots * _SAMPLES_PER_PIVOT)
            .toArrow()
        )
        sample = _to_matrix(sample_table["vector"], max(dim or 0, 1)).astype(float)
        pivots = sample[:n_pivots].copy() if count else np.zeros((1, 1))
        for _ in range(_KMEANS_ITERATIONS):
            assignments = _find_nearest_pivots(sample, pivots)
            for pivot_idx in np.unique(assignments):
                pivots[pivot_idx] = sample[assignments == pivot_idx].mean(axis=0)
        return cls(
            pivots, materialize(_build_shards(vectors, pivots, shard_vectors), "shards")
        )

    def search(
        self, queries: DataFrame, k: int, block_queries: int = 1024
    ) -> DataFrame:
        """Find up to ``k`` matches with the highest inner product for each ``vec_id, vector`` row.

        Returns ``query_id, rank, vec_id, score``. Ties are broken by the smaller id, and a vector
        with the query's own id is excluded. The result is empty if there are no queries or no
        candidates. Raises an error if a score that belongs in the result overflows 64 bits.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        blocks_df = materialize(
            _build_shards(queries, self.pivots, block_queries), "query-blocks"
        )
        probes_df = self._plan_visits(blocks_df, k)
        shard_bounds_df = self.shards.select("pivot", "shard", "inner", "outer")
        candidates_df = skew_join(probes_df, shard_bounds_df, "pivot").filter(
            "inner <= far AND outer >= near"
        )
        pairs_df = skew_join(
            candidates_df, self.shards.select("shard", "content"), "shard"
        )
        pivots = self.pivots

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, block, shard in _unpack_batches(batches, pivots.shape[1]):
                thresholds = np.frombuffer(row["floors"], np.int64)
                hits, _ = search_shard(
                    block, thresholds, shard, pivots[row["pivot"]], k
                )
                yield pa.record_batch(
                    {
                        "query_id": block.ids[hits.rows],
                        "vec_id": hits.ids,
                        "score": hits.scores,
                    }
                )

        hits_df = pairs_df.mapInArrow(
            search_shards, "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = hits_df.withColumn("rank", row_number().over(rank_window))
        is_top_k = col("rank") <= k
        error = raise_error(format_string(OVERFLOW_MESSAGE, "query_id", "vec_id"))
        overflow_check = when(is_top_k & (col("score") == MIN_SCORE), error).otherwise(
            True
        )
        return ranked_df.filter(is_top_k & overflow_check).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _plan_visits(self, blocks_df: DataFrame, k: int) -> DataFrame:
        """For each block and pivot, find the queries it may improve and the radii to search."""
        pivots = self.pivots
        pivot_bounds = self.shards.groupBy("pivot").agg(
            F.min("inner"), F.max("outer"), F.max("longest")
        )
        pivot_bounds = [tuple(bounds) for bounds in pivot_bounds.collect()]

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, block, nearest_shard in _unpack_batches(batches, pivots.shape[1]):
                thresholds = np.full(len(block.ids), MIN_SCORE)
                if nearest_shard is not None:
                    _, thresholds = search_shard(
                        block, thresholds, nearest_shard, pivots[row["pivot"]], k
                    )
                yield from _route_queries(block, thresholds, pivots, pivot_bounds)

        midpoints_df = blocks_df.selectExpr(
            "pivot", "shard AS block", "(inner + outer) / 2 AS middle"
        )
        proximity_key = expr("struct(abs((inner + outer) / 2 - middle), shard)")
        nearest_shards_df = (
            skew_join(midpoints_df, self.shards.drop("content"), "pivot", "left")
            .groupBy("block")
            .agg(min_by("shard", proximity_key).alias("shard"))
        )
        queries_df = blocks_df.selectExpr(
            "pivot", "shard AS block", "content AS queries"
        )
        contents_df = self.shards.select("shard", "content")
        pairs_df = skew_join(
            queries_df.join(nearest_shards_df, "block"), contents_df, "shard", "left"
        )
        schema = "pivot long, near double, far double, queries binary, floors binary"
        return pairs_df.mapInArrow(plan_probes, schema)


def _route_queries(
    block: Packed, thresholds: np.ndarray, pivots: np.ndarray, pivot_bounds: list[tuple]
) -> Iterator[pa.RecordBatch]:
    norms = block.distances()
    for pivot, inner, outer, max_norm in pivot_bounds:
        distances = block.distances(pivots[pivot])
        query_idx = np.flatnonzero(
            score_upper_bound(norms, distances, inner, outer, max_norm) >= thresholds
        )
        if len(query_idx):
            radius = search_radius(norms, distances, thresholds, outer, max_norm)
            yield pa.record_batch(
                {
                    "pivot": [pivot],
                    "near": [(distances - radius)[query_idx].min()],
                    "far": [(distances + radius)[query_idx].max()],
                    "queries": [block.take(query_idx).to_bytes()],
                    "floors": [thresholds[query_idx].tobytes()],
                }
            )


def _build_shards(vectors: DataFrame, pivots: np.ndarray, shard_size: int) -> DataFrame:
    """Partition each pivot's vectors by distance into shards of about ``shard_size`` vectors.

    A shard's id is the id of its first vector. Cumulative counts over narrow distance buckets
    (rings) give each vector an approximate rank without a global sort. Ranks within a ring are
    salted by hash, so that any number of identical vectors is spread over enough shards.
    """
    dim = pivots.shape[1]

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            assignments = _find_nearest_pivots(matrix, pivots)
            distances = np.linalg.norm(matrix - pivots[assignments], axis=1)
            yield batch.append_column("pivot", assignments).append_column(
                "distance", distances
            )

    def pack_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
        shard = Packed(group["vec_id"].to_numpy(), _to_matrix(group["vector"], dim))
        return pa.table(
            {
                "pivot": group["pivot"][:1],
                "inner": group["distance"][:1],
                "outer": group["distance"][-1:],
                "longest": [shard.distances().max()],
                "shard": shard.ids[:1],
                "content": [shard.to_bytes()],
            }
        )

    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    ring = struct(
        "pivot", floor(log1p("distance") * _RINGS_PER_LOG_UNIT).alias("number")
    )
    assigned_df = typed_df.mapInArrow(
        assign_pivots, _ASSIGNED_VECTOR_SCHEMA
    ).withColumn("ring", ring)
    running_count = F.sum("count").over(
        Window.partitionBy("ring.pivot").orderBy("ring.number")
    )
    rings_df = (
        assigned_df.groupBy("ring")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank = col("before") + salt("vec_id", count=col("count"))
    ranked_df = skew_join(assigned_df, rings_df, "ring").withColumn(
        "part", floor(rank / shard_size)
    )
    members_df = ranked_df.select("pivot", "part", "distance", "vec_id", "vector")
    return members_df.groupBy("pivot", "part").applyInArrow(pack_shard, _SHARD_SCHEMA)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[tuple[dict, Packed, Packed | None]]:
    """Yield each row with its deserialised ``queries`` block and ``content`` shard, if any."""
    for batch in batches:
        for row in (scalar.as_py() for scalar in batch.to_struct_array()):
            shard = row["content"] and Packed.from_bytes(row["content"], dim)
            yield row, Packed.from_bytes(row["queries"], dim), shard


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim``; dropped components would only multiply zeros."""
    resized = pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    return pc.list_flatten(resized).fill_null(0).to_numpy().reshape(len(vectors), dim)


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(axis=1) - 2 * matrix @ pivots.T, axis=1)
