"""Approximate nearest neighbours using stable projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Vectors are projected onto a few Gaussian directions and indexed in a kd-tree. The ratio of squared
projected distance to squared true distance follows a chi-square distribution. A query verifies
candidates in order of projected distance, and terminates early once any vector closer than its
k-th best would already have been found with the configured confidence.

Vectors are hash-partitioned into shards of bounded size with one tree each, and every query block
searches every shard. The fraction of a shard that is verified depends on how well separated the
neighbours are from the rest: it is small for clustered vectors and large for uniformly random ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from chartfold.llm.kd_tree import KdTree, squared_norms
from chartfold.llm.tasks import checkpoint_and_free_shuffles
from chartfold.workspace import spread

_CANDIDATES_PER_TEST = 256
# Floating-point tolerance between projections of equal vectors, relative to the vector norm.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Each of the ``k`` true neighbours is found with a probability of at least ``confidence``."""

    k: int = 10
    confidence: float = 0.98
    projections: int = 16
    seed: int = 0
    shard_rows: int = 8192
    block_queries: int = 16384

    def __post_init__(self):
        if (
            min(self.k, self.projections) < 1
            or not 0 < self.confidence < 1
            or self.projections % 2
        ):
            raise ValueError(
                "need k >= 1, 0 < confidence < 1 and an even number of projections"
            )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's nearest candidates.

    Scores are exact double-precision Euclidean distances, and ties go to the smaller ID. A query
    never matches its own ID or a vector of another dimension, and returns fewer than ``k`` rows if
    there are too few candidates. Rows are skipped if the ID is null, or the vector is null, zero or
    contains a null or non-finite value. Duplicate IDs use their lexicographically smallest vector.
    Other columns are not read.
    """
    queries, candidates = (
        checkpoint_and_free_shuffles(_get_valid_vectors(df, key, vector))
        for df in (queries, candidates)
    )
    num_blocks = max(math.ceil(queries.count() / config.block_queries), 1)
    num_shards = max(math.ceil(candidates.count() / config.shard_rows), 1)

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiled = df.select(
            "*",
            size("vector").alias("length"),
            block.alias("block"),
            shard.alias("shard"),
        )
        return spread(tiled, "length", "block", "shard").groupBy(
            "length", "block", "shard"
        )

    neighbours = (
        group_by_tile(
            queries, _hash_partition_id(num_blocks), _explode_partition_ids(num_shards)
        )
        .cogroup(
            group_by_tile(
                candidates,
                _explode_partition_ids(num_blocks),
                _hash_partition_id(num_shards),
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, config),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= config.k)


class ProjectedIndex:
    """A kd-tree index over the random projections of one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._k = config.k
        shape = vectors.shape[1], config.projections
        self._directions = np.random.default_rng(config.seed).standard_normal(shape)
        self._tree = KdTree(vectors @ self._directions)
        self._quantile = chi_square_quantile(config.projections, config.confidence)

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the neighbours' IDs and distances, and the number of candidates verified."""
        ids = self._ids[:0]
        distances = np.empty(0)
        num_verified = 0
        radius = math.inf
        tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(query)
        for positions, projected_sq_dists in self._candidates(query):
            positions = positions[
                projected_sq_dists <= self._quantile * (radius + tolerance) ** 2
            ]
            if not len(positions):
                break
            num_verified += len(positions)
            exact_dists = np.sqrt(squared_norms(self._vectors[positions] - query))
            is_eligible = (exact_dists <= radius) & (self._ids[positions] != query_id)
            if is_eligible.any():
                ids = np.append(ids, self._ids[positions[is_eligible]])
                distances = np.append(distances, exact_dists[is_eligible])
                top_k = np.lexsort((ids, distances))[: self._k]
                ids, distances = ids[top_k], distances[top_k]
                radius = distances[-1] if len(top_k) == self._k else math.inf
        return ids, distances, num_verified

    def _candidates(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for positions, projected_sq_dists in self._tree.nearest_first(
            query @ self._directions
        ):
            for start in range(0, len(positions), _CANDIDATES_PER_TEST):
                chunk = slice(start, start + _CANDIDATES_PER_TEST)
                yield positions[chunk], projected_sq_dists[chunk]


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Compute the chi-square quantile by bisection.

    Requires even degrees of freedom, for which the upper tail is a finite Poisson sum.
    """

    def upper_tail(x: float) -> float:
        log_terms = (
            n * math.log(x / 2) - x / 2 - math.lgamma(n + 1)
            for n in range(degrees // 2)
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, degrees / (1 - probability)
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if upper_tail(middle) > 1 - probability else (low, middle)
        )
    return high


def _get_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_vectors = vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_tile(block: pa.Table, shard: pa.Table, config: SearchConfig) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if block.num_rows and shard.num_rows:
        index = ProjectedIndex(*_extract_ids_and_vectors(shard.sort_by("id")), config)
        for query_id, query in zip(*_extract_ids_and_vectors(block)):
            ids, distances, _ = index.nearest(query_id, query)
            results.append((np.full(len(ids), query_id), ids, distances))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(table.num_rows, -1)
