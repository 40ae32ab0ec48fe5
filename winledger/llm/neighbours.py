"""Approximate nearest neighbour search by inner product, using sharded robust-pruned graphs.

Vectors are hash-partitioned into shards of bounded size, each with its own directed graph (Subramanya
et al., "DiskANN", 2019): a greedy search finds candidate neighbours for each new point, and a candidate
is pruned if a selected neighbour is much closer to it. Query blocks are replicated to every shard, where
a beam search traverses the graph. Candidates are scored exactly, and the per-shard top k are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.llm.batches import lengths_to_offsets, ranges, run_start_mask
from winledger.llm.proximity_graph import beam_search, build_graph, to_scaled_float32
from winledger.storage.scratch import materialize

_NODE_SCHEMA = "width int, shard long, node long, ids array<long>, vector array<double>, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_MIN_SHARDS = 4
_QUERY_BATCH_SIZE = 256

CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index: a DataFrame of `nodes`, which can be saved and reloaded, and the number of `shards`.

    Input vectors have columns `vec_id` and `embedding`. Vectors that are null or zero, or have a null id
    or a null or non-finite component, are ignored. Only vectors of the same dimension are compared.
    Vectors are deduplicated by id and dimension, keeping the lexicographically smallest. Identical
    vectors in a shard share a node, so duplicates cannot fill up the neighbour lists.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 32,
        beam_width: int = 64,
        alpha: float = 1.2,
        shard_rows: int = 8192,
    ) -> "GraphIndex":
        """Index all valid vectors. A larger `alpha` (at least 1) retains more long-range edges."""
        n_shards = max(math.ceil(vectors.count() / shard_rows), _MIN_SHARDS)

        def index_shard(rows: pa.Table) -> pa.Table:
            return _build_shard_nodes(rows, degree, beam_width, alpha)

        sharded = _filter_valid_vectors(vectors).withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        )
        # An explicit partition count stops these few, compute-heavy rows from being coalesced into one task.
        groups = sharded.repartition(4 * n_shards, "width", "shard").groupBy(
            "width", "shard"
        )
        return cls(
            materialize(groups.applyInArrow(index_shard, _NODE_SCHEMA)), n_shards
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam_width: int = 128,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id` and exact `score`.

        Ties are broken by the smaller id, and a query's own id is excluded from its results.
        """

        def search_graph(
            points: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return beam_search(points, graph, query_vectors, max(beam_width, k + 1))[0]

        return self._nearest(queries, k, block_rows, search_graph)

    def recall(
        self,
        queries: DataFrame,
        k: int = 20,
        beam_width: int = 128,
        block_rows: int = 8192,
    ) -> float:
        """Compute the recall@k of `search` against a brute-force scan of every shard."""

        def scan_all(
            points: np.ndarray, _graph: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.tile(np.arange(len(points)), (len(query_vectors), 1))

        retrieved = self.search(queries, k, beam_width, block_rows).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined = self._nearest(queries, k, block_rows, scan_all).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.try_divide(F.count("found"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        get_candidates: CandidateGenerator,
    ) -> DataFrame:
        n_blocks = max(math.ceil(queries.count() / block_rows), 1)
        replicated_queries = _filter_valid_vectors(queries).withColumns(
            {
                "block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)),
                "shard": _explode_range(self.shards),
            }
        )
        group_keys = ["width", "shard", "block"]
        node_groups, query_groups = (
            df.repartition(4 * self.shards * n_blocks, *group_keys).groupBy(*group_keys)
            for df in (
                self.nodes.withColumn("block", _explode_range(n_blocks)),
                replicated_queries,
            )
        )

        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return (
                _top_k_in_shard(nodes, block, k, get_candidates)
                if len(nodes) and len(block)
                else _RESULT_SCHEMA.empty_table()
            )

        shard_results = node_groups.cogroup(query_groups).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = typed.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.withColumn("width", F.size("vector"))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def _deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[run_start_mask(ids[order])]
    return ids[order], vectors[order]


def _build_shard_nodes(
    rows: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    """Build one node per distinct vector in a shard, inserting the most central first and the rest in random order."""
    ids, vectors = _deduplicate_by_id(rows)
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    points = to_scaled_float32(unique_vectors)
    sort_keys = np.random.default_rng(0).random(len(points))
    sort_keys[np.argmax(points @ points.mean(axis=0))] = -1
    order = np.argsort(sort_keys)
    node_indices = np.argsort(order)[inverse.ravel()]
    members = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(node_indices)),
        ids[np.argsort(node_indices, kind="stable")],
    )
    return pa.table(
        {
            "width": rows["width"][: len(order)],
            "shard": rows["shard"][: len(order)],
            "node": np.arange(len(order)),
            "ids": members,
            "vector": _to_list_array(unique_vectors[order]),
            "edges": _to_list_array(
                build_graph(points[order], degree, beam_width, alpha)
            ),
        }
    )


def _top_k_in_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, get_candidates: CandidateGenerator
) -> pa.Table:
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"])
    graph = _to_matrix(nodes["edges"])
    members = nodes["ids"].combine_chunks()
    points = to_scaled_float32(vectors)
    transposed = np.ascontiguousarray(vectors.T)
    query_ids, queries = _deduplicate_by_id(query_block)
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scaled_queries = queries[batch] / np.abs(queries[batch]).max(
            axis=1, keepdims=True
        )
        candidates = get_candidates(points, graph, scaled_queries.astype(np.float32))
        # Sum one component at a time so identical vectors get exactly the same score in every shard.
        scores = sum(
            values[candidates] * query_values[:, None]
            for values, query_values in zip(transposed, queries[batch].T)
        )
        results.append(
            _top_k_members(
                query_ids[batch],
                candidates,
                np.where(candidates < 0, -np.inf, scores),
                members,
                k,
            )
        )
    return pa.Table.from_batches(results)


def _top_k_members(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    members: pa.ListArray,
    k: int,
) -> pa.RecordBatch:
    """Return the top `k` vector ids from each query's candidate nodes. Only a node's `k + 1` smallest ids can qualify."""
    threshold = np.sort(scores, axis=1)[:, -min(k + 1, scores.shape[1])]
    query_indices, positions = np.nonzero(
        (scores >= threshold[:, None]) & (candidates >= 0)
    )
    nodes = candidates[query_indices, positions]
    offsets = members.offsets.to_numpy()
    counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    ids = members.values.to_numpy()[ranges(offsets[nodes], counts)]
    pair_query_ids = np.repeat(query_ids[query_indices], counts)
    scores = np.repeat(scores[query_indices, positions], counts)
    order = np.lexsort((ids, -scores, pair_query_ids))
    order = order[ids[order] != pair_query_ids[order]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(pair_query_ids[order], pair_query_ids[order])
        < k
    ]
    return pa.record_batch(
        [pair_query_ids[order], ids[order], scores[order]], _RESULT_SCHEMA
    )
