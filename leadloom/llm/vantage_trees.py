"""Cosine nearest-neighbour search with one vantage-point tree per shard (Yianilos, 1993).

For unit vectors, Euclidean distance is a metric that gives the same ranking as cosine similarity.
Each tree is stored implicitly in its shard's row order. A node is a range of rows: the vantage
point first, then the half of the rows inside its ``radius``, then the half outside.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import run_offsets
from leadloom.llm.frames import (
    assign_balanced_groups,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)
from leadloom.llm.vectors import is_valid_vector, count_by_dimension, unit_matrix
from leadloom.operators.ordered import top_rows
from leadloom.sources.outputs import publish, read_published
from leadloom.workspace import materialize, temporary_steps

LEAF_ROWS = 128

_SMALLEST_SHARD = 8 * LEAF_ROWS
_QUERIES_PER_BATCH = 2048
_WIDENING_FACTORS = (0.25, 1.0)
_VALUES_PER_BATCH = 1 << 20
# Tolerances that exceed the rounding error of a cosine and of a distance derived from one.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _midpoint(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def build_tree(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a vantage-point tree and return its row order and the radius at each position."""
    rng = np.random.default_rng(0)
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_ROWS:
            # The best vantage point has the highest variance in distance to the sampled rows.
            candidates, sample = (rng.integers(start, end, size) for size in (16, 128))
            variances = _cosine_to_distance(
                unit_vectors[order[candidates]] @ unit_vectors[order[sample]].T
            ).var(axis=1)
            vantage = candidates[variances.argmax()]
            middle = _midpoint(start, end)
            order[[start, vantage]] = order[[vantage, start]]
            rest = order[start + 1 : end]
            distances = _cosine_to_distance(
                unit_vectors[rest] @ unit_vectors[order[start]]
            )
            by_distance = np.argsort(distances, kind="stable")
            rest[:], radii[start] = (
                rest[by_distance],
                distances[by_distance[middle - start - 1]],
            )
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


class TreeSearch:
    """Batched k-nearest-neighbour search over a single tree.

    ``scores`` and ``found`` hold each query's best cosines and ids so far, and ``compared`` counts
    the (query, row) pairs evaluated.
    """

    def __init__(
        self,
        ids: np.ndarray,
        unit_vectors: np.ndarray,
        radii: np.ndarray,
        k: int,
        factor: float,
    ):
        self._ids = ids
        self._units = unit_vectors
        self._radii = radii
        self._k = k
        self._factor = factor
        self.compared = 0

    def run(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's cosines and ids, nearest first. Missing neighbours score -inf."""
        self._query_ids, self._queries = query_ids, queries
        self.scores = np.full((len(queries), self._k), -np.inf)
        self.found = np.zeros((len(queries), self._k), np.int64)
        # Search each query's root-to-leaf path before widening, to tighten its bound early.
        all_queries = np.arange(len(queries))
        root_bounds = np.full(len(queries), -1.0)
        self._searched, self._horizon = root_bounds - 1, root_bounds
        for fraction in _WIDENING_FACTORS:
            self._visit(0, len(self._ids), all_queries, root_bounds)
            self._searched = self._horizon
            self._horizon = np.maximum(
                self._searched, fraction * self._reach(all_queries)
            )
        self._visit(0, len(self._ids), all_queries, root_bounds)
        return self.scores, self.found

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which subtrees are pruned."""
        return (
            _cosine_to_distance(self.scores[query_idx, -1]) + _DISTANCE_SLACK
        ) / self._factor

    def _visit(
        self, start: int, end: int, query_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a node recursively.

        ``lower_bounds`` holds each query's minimum distance to the node, and is negative if the
        node is on that query's root-to-leaf path.
        """
        in_range = lower_bounds <= np.minimum(
            self._horizon[query_idx], self._reach(query_idx)
        )
        query_idx = query_idx[in_range]
        lower_bounds = lower_bounds[in_range]
        if not len(query_idx):
            return
        is_leaf = end - start <= LEAF_ROWS
        self._offer(
            start,
            end if is_leaf else start + 1,
            query_idx[lower_bounds > self._searched[query_idx]],
        )
        if not is_leaf:
            signed_distances = _cosine_to_distance(
                (self._queries[query_idx] * self._units[start]).sum(axis=1)
            )
            signed_distances -= self._radii[start]
            middle = _midpoint(start, end)
            inside = signed_distances < 0
            far_bounds = np.maximum(lower_bounds, np.abs(signed_distances))
            self._visit(
                start + 1, middle, query_idx, np.where(inside, lower_bounds, far_bounds)
            )
            self._visit(
                middle, end, query_idx, np.where(inside, far_bounds, lower_bounds)
            )

    def _offer(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Score rows ``start`` to ``end`` against the given queries and update their top k."""
        k = self._k
        approx_scores = self._queries[query_idx] @ self._units[start:end].T
        self.compared += approx_scores.size
        approx_scores[self._query_ids[query_idx, None] == self._ids[start:end]] = (
            -np.inf
        )
        thresholds = np.maximum(self.scores[query_idx, -1], -2)
        if end - start > k:
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        query_positions, rows = np.nonzero(
            approx_scores >= thresholds[:, None] - _COSINE_SLACK
        )
        batch_size = max(1, _VALUES_PER_BATCH // self._units.shape[1])
        for i in range(0, len(rows), batch_size):
            self._merge(
                query_idx[query_positions[i : i + batch_size]],
                start + rows[i : i + batch_size],
            )

    def _merge(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        # A matrix product may round equal vectors differently. Rescore row-wise so ties are exact.
        exact_scores = (self._queries[query_idx] * self._units[rows]).sum(axis=1)
        updated_idx = query_idx[run_offsets(query_idx)[:-1]]
        query_idx = np.concatenate([np.repeat(updated_idx, self._k), query_idx])
        scores = np.concatenate([self.scores[updated_idx].ravel(), exact_scores])
        ids = np.concatenate([self.found[updated_idx].ravel(), self._ids[rows]])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(self._k)]
        self.scores[updated_idx], self.found[updated_idx] = scores[top_k], ids[top_k]


def _shard_range(layout: Mapping[int, range], vector_col: str) -> tuple[Column, Column]:
    """Return the first and last shard for each vector's dimension, or nulls if there are none."""

    def lookup_shard(index: int) -> Column:
        entries = [
            F.lit(n)
            for dimension, shards in layout.items()
            for n in (dimension, shards[index])
        ]
        return F.try_element_at(
            F.create_map(*entries).cast("map<int, long>"), F.size(vector_col)
        )

    return lookup_shard(0), lookup_shard(-1)


@dataclass(frozen=True)
class VantageIndex:
    """A sharded tree index storing each valid vector with its ``shard``, ``slot`` and ``radius``.

    ``layout`` maps each vector dimension to its own range of shards.
    """

    rows: DataFrame
    layout: Mapping[int, range]

    @property
    def shards(self) -> int:
        """The total number of shards across all dimensions."""
        return sum(map(len, self.layout.values()))

    @property
    def dimension(self) -> int:
        """The largest vector dimension in the index."""
        return max(self.layout, default=0)

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_values: int = 1 << 22,
        location: str | None = None,
    ) -> "VantageIndex":
        """Index all vectors, in shards of at most about ``shard_values`` components.

        Rows are sharded by hash, so clusters, duplicate vectors and duplicate ids do not cause
        skew. Rows are skipped if the id is null, or if the vector is null, zero or has a null or
        non-finite component. Rows are not deduplicated. If ``location`` is given, the index is
        persisted there for :meth:`load`.
        """
        layout, start = {}, 0
        for dimension, count in count_by_dimension(vectors).items():
            parallelism = min(get_shuffle_partitions(vectors), count // _SMALLEST_SHARD)
            num_shards = max(math.ceil(count * dimension / shard_values), parallelism)
            layout[dimension], start = (
                range(start, start + num_shards),
                start + num_shards,
            )

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            order, radii = build_tree(unit_matrix(shard["embedding"]))
            tree = shard.take(order).append_column("slot", [np.arange(len(order))])
            return tree.append_column("radius", [radii])

        valid_vectors = vectors.filter(is_valid_vector()).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").alias("embedding"),
        )
        first_shard, last_shard = _shard_range(layout, "embedding")
        sharded = assign_balanced_groups(
            valid_vectors, "vec_id", "shard", last_shard - first_shard + 1
        )
        sharded = sharded.withColumn("shard", first_shard + F.col("shard"))
        schema = f"{sharded.schema.toNullable().toDDL()}, slot long, radius double"
        trees = sharded.groupBy("shard").applyInArrow(build_shard_tree, schema)
        return cls(publish(trees, location) if location else materialize(trees), layout)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "VantageIndex":
        """Load the latest index that :meth:`build` persisted at ``location``."""
        rows = read_published(spark, location)
        shard_ranges = (
            rows.groupBy(F.size("embedding"))
            .agg(F.min("shard"), F.max("shard"))
            .collect()
        )
        return cls(
            rows,
            {
                dimension: range(first, last + 1)
                for dimension, first, last in shard_ranges
            },
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        factor: float = 1.0,
        block_values: int = 1 << 22,
        blocks_per_pass: int = 2,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the cosine similarity ``score``.

        A subtree is pruned when its triangle-inequality lower bound exceeds the current k-th
        distance divided by ``factor``. A factor of 1 gives an exact search. Larger factors scan
        fewer rows, and each result is at most ``factor`` times as far as the true neighbour of
        that rank.

        Queries run against every shard of their dimension, in blocks of at most about
        ``block_values`` components. Each block shuffles about two copies of the index. Only
        ``blocks_per_pass`` blocks run at once, and their results are materialized before the next
        pass, so more queries increase run time but not peak shuffle disk usage.

        A query never matches a row with the same id. Ties are broken by smallest id, and all
        candidates are returned if there are fewer than ``k``. Queries that would be invalid as
        index rows return no results. Queries are deduplicated by id, keeping the smallest vector
        in sort order.
        """
        if min(k, factor, blocks_per_pass) < 1:
            raise ValueError(
                "Each of k, the factor and the blocks per pass must be at least 1"
            )
        spark = queries.sparkSession
        with temporary_steps(spark) as persist_result, eager_shuffle_cleanup(spark):
            valid_queries = materialize(
                queries.filter(
                    is_valid_vector() & F.size("embedding").isin(list(self.layout))
                )
                .groupBy(F.col("vec_id").cast("long").alias("query_id"))
                .agg(F.min("embedding").alias("query"))
            )
            num_blocks = max(
                1,
                math.ceil(
                    valid_queries.count() * max(self.dimension, k) / block_values
                ),
            )
            valid_queries = valid_queries.withColumn(
                "block", F.pmod(F.xxhash64("query_id"), num_blocks)
            )
            pass_starts = range(0, num_blocks, blocks_per_pass)
            passes = [
                range(start, min(start + blocks_per_pass, num_blocks))
                for start in pass_starts
            ]
            results = [
                persist_result(self._answer(valid_queries, blocks, k, factor))
                for blocks in passes
            ]
        return reduce(DataFrame.union, results)

    def _answer(
        self, queries: DataFrame, blocks: range, k: int, factor: float
    ) -> DataFrame:
        """Return the top ``k`` neighbours across all shards for the queries in ``blocks``."""

        def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
            query_ids = block["query_id"].to_numpy()
            names = ["query_id", "vec_id", "score"]
            if not len(tree) or not len(block):
                return pa.table([query_ids[:0], query_ids[:0], np.zeros(0)], names)
            tree = tree.sort_by("slot")
            query_vectors = unit_matrix(block["query"])
            ids = tree["vec_id"].to_numpy()
            radii = tree["radius"].to_numpy()
            search = TreeSearch(ids, unit_matrix(tree["embedding"]), radii, k, factor)
            split_points = range(_QUERIES_PER_BATCH, len(block), _QUERIES_PER_BATCH)
            batch_results = map(
                search.run,
                np.split(query_ids, split_points),
                np.split(query_vectors, split_points),
            )
            scores, neighbour_ids = map(np.vstack, zip(*batch_results))
            hits = pa.table(
                [np.repeat(query_ids, k), neighbour_ids.ravel(), scores.ravel()], names
            )
            return hits.filter(np.isfinite(scores.ravel()))

        first, last = blocks[0], blocks[-1]
        trees = self.rows.selectExpr(
            "*", f"explode(sequence({first}L, {last}L)) AS block"
        )
        shard_queries = queries.filter(F.col("block").between(first, last)).withColumn(
            "shard", F.explode(F.sequence(*_shard_range(self.layout, "query")))
        )
        hits = (
            trees.groupBy("shard", "block")
            .cogroup(shard_queries.groupBy("shard", "block"))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )
        nearest = top_rows(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return nearest.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )
