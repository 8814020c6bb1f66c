"""Approximate nearest neighbours by inner product, using stable projections in a kd-tree.

Based on SRS (Sun et al., PVLDB 8(1), 2014). A Gaussian projection to ``m`` dimensions multiplies a squared distance by
a chi-square variable with ``m`` degrees of freedom. Each query scans the projected space in expanding rings and
verifies candidates against the original vectors. It terminates once any vector closer than its k-th best match would,
with the given confidence, have been projected inside the scanned radius.

Inner product search is reduced to distance search by scaling vectors into the unit ball and adding a coordinate that
lifts them onto the unit sphere. That coordinate is not projected but scaled by the chi-square quantile, which keeps
the termination test exact.

The top levels of the tree are fitted on a sample and partition the rows into shards. Each task builds the subtree for
its shard. A query searches its home shard first, then only the other shards within its stopping radius.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.llm import ragged
from unbasket.llm.frames import add_columns, broadcast_model, is_sampled
from unbasket.llm.kd_tree import KdTree
from unbasket.operators.lookups import local_frame
from unbasket.storage import materialise

PROJECTED_DIMENSIONS = 8
CONFIDENCE = 0.95

# Maximum number of projected rows used to fit the top levels of the tree.
SAMPLE_ROWS = 2**17

# Approximate per-task memory limit for a shard's vectors, and the minimum shard count for small tables.
SHARD_BYTES = 64 * 2**20
MIN_SHARDS = 8

_LEAF_ROWS = 128
_SAMPLED_PER_CELL = 32
_PAIR_BATCH_SIZE = 2**22
_VALUES_PER_BATCH = 2**15

# If a query's ring covers more than this fraction of a leaf, multiplying by the whole leaf is cheaper than gathering
# individual rows. Rings are disjoint, so this happens at most once per query and leaf.
_DENSE_SHARE = 0.5

# For unit vectors, squared distances and score differences below this are indistinguishable from rounding error.
_ROUNDING_TOLERANCE = 1e-9

_SEARCH_RESULT_SCHEMA = "vec_id bigint, ids array<bigint>, scores array<double>, further array<int>, bound double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    dimensions: int = PROJECTED_DIMENSIONS,
    shard_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` ``vectors`` per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id. Scores are exact
    double-precision inner products, with ties broken by the smaller id. Each true neighbour is found with probability
    at least ``confidence``, and a query returns fewer than ``k`` rows only if there are too few candidates.

    Rows are skipped if the id or vector is null, or the vector is zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector in array order. Shorter vectors are zero-padded.
    """
    spark = vectors.sparkSession
    index_df = materialise(_filter_valid_vectors(vectors))
    queries = materialise(_filter_valid_vectors(queries))
    n_rows, embedding_dim, max_norm = index_df.selectExpr(
        "count(*)", "max(size(embedding))", "max(norm)"
    ).first()
    if not n_rows:
        return local_frame(
            spark, [], "query_id bigint, rank int, vec_id bigint, score double"
        )

    matrix = np.random.default_rng(seed).standard_normal((embedding_dim, dimensions))
    projection = Projection(
        matrix, max_norm, chi_square_quantile(confidence, dimensions)
    )
    layout = _fit_layout(
        index_df,
        n_rows,
        projection,
        max(MIN_SHARDS, math.ceil(8 * embedding_dim * n_rows / shard_bytes)),
    )
    broadcast_layout = broadcast_model(spark, layout)

    def search_shards(routed_queries: DataFrame, is_home: bool) -> DataFrame:
        return (
            _add_home_shard(index_df, broadcast_layout, are_queries=False)
            .unionByName(routed_queries, allowMissingColumns=True)
            .repartitionById(layout.n_shards, "shard")
            .sortWithinPartitions(F.isnotnull("bound"), "vec_id")
            .mapInArrow(
                lambda batches: _search_shard(
                    batches, broadcast_layout.value, k, is_home
                ),
                _SEARCH_RESULT_SCHEMA,
            )
        )

    home_queries = _add_home_shard(
        queries, broadcast_layout, are_queries=True
    ).withColumn("bound", F.lit(-math.inf))
    home_results = materialise(search_shards(home_queries, is_home=True))
    fanout_queries = home_results.join(queries, "vec_id").selectExpr(
        "vec_id", "embedding", "bound", "explode(further) AS shard"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        home_results.unionByName(search_shards(fanout_queries, is_home=False))
        .selectExpr(
            "vec_id AS query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
        )
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .where(f"rank <= {k}")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the incomplete gamma function."""
    if not 0 < probability < 1:
        raise ValueError("The confidence must lie between 0 and 1.")
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        powers = (dof / 2 + term for term in range(4 * dof + 150))
        cdf = sum(
            math.exp(power * math.log(mid / 2) - mid / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


class Projection(NamedTuple):
    """A Gaussian projection ``matrix``, the maximum indexed norm, and the termination test's chi-square ``quantile``."""

    matrix: np.ndarray
    top_norm: float
    quantile: float

    def dense(self, embeddings: pa.Array) -> np.ndarray:
        """Convert to a float64 matrix of the index's width. Extra query components would only multiply zeros."""
        lengths = embeddings.value_lengths().to_numpy()
        embedding_dim = len(self.matrix)
        padded = np.zeros((len(lengths), lengths.max(initial=embedding_dim)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        return padded[:, :embedding_dim]

    def points(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        scaled = vectors / (_norms(vectors)[:, None] if are_queries else self.top_norm)
        squared_lift = (
            np.zeros(len(vectors))
            if are_queries
            else np.maximum(1 - _norms(scaled) ** 2, 0)
        )
        return np.column_stack(
            [
                np.einsum("ij,jk->ik", scaled, self.matrix),
                np.sqrt(self.quantile * squared_lift),
            ]
        )

    def stopping_radii(self, queries: np.ndarray, kth_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radius at which each query can stop; infinite until it has k results."""
        return (
            self.quantile * (2 - 2 * kth_scores / _norms(queries) / self.top_norm)
            + _ROUNDING_TOLERANCE
        )


class ShardLayout(NamedTuple):
    """The top levels of the tree. Leaf ``c`` maps to the shards in ``range(first_shards[c], first_shards[c + 1])``."""

    projection: Projection
    cells: KdTree
    first_shards: np.ndarray

    @property
    def n_shards(self) -> int:
        return int(self.first_shards[-1])

    def home_shards(self, points: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        cells = self.cells.leaf_of(points)
        return (
            self.first_shards[cells] + id_hashes % np.diff(self.first_shards)[cells]
        ).astype(np.int32)

    def further_shards(
        self, queries: np.ndarray, kth_scores: np.ndarray, home_shard: int
    ) -> pa.ListArray:
        points = self.projection.points(queries, are_queries=True)
        query_indices, cells = self.cells.leaves_within(
            points, self.projection.stopping_radii(queries, kth_scores)
        )
        shard_counts = np.diff(self.first_shards)[cells]
        query_indices = np.repeat(query_indices, shard_counts)
        shards = ragged.concat_ranges(self.first_shards[cells], shard_counts).astype(
            np.int32
        )
        offsets = np.searchsorted(
            query_indices[shards != home_shard], np.arange(len(queries) + 1)
        )
        return ragged.as_lists(shards[shards != home_shard], offsets)


class Candidates(NamedTuple):
    """Query indices, the row indices of one leaf, and a mask of the query-row pairs inside the search ring."""

    owners: np.ndarray
    rows: np.ndarray
    in_ring: np.ndarray


class ShardIndex:
    """A kd-tree over one shard's projected vectors. ``n_verified`` counts the scores computed so far."""

    def __init__(self, projection: Projection, ids: np.ndarray, vectors: np.ndarray):
        self.projection = projection
        self.ids = ids
        self.vectors = vectors
        self.n_verified = 0
        self.points = projection.points(vectors, are_queries=False)
        self.tree, self.leaves = KdTree.build(
            self.points, (len(ids) // _LEAF_ROWS).bit_length() - 1
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` ids and scores at or above its minimum score. Unfilled slots score -inf."""
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        points = self.projection.points(queries, are_queries=True)
        max_radii = (
            _norms(points) + _norms(self.points).max(initial=0)
        ) ** 2 + _ROUNDING_TOLERANCE
        tolerances = _ROUNDING_TOLERANCE * self.projection.top_norm * _norms(queries)
        inner_radii = np.full(len(queries), -np.inf)
        outer_radii = self._first_radii(points)
        while True:
            kth_scores = np.maximum(scores[:, -1], min_scores)
            radius_limits = np.minimum(
                self.projection.stopping_radii(queries, kth_scores), max_radii
            )
            if not len(active := np.flatnonzero(inner_radii < radius_limits)):
                return ids, scores
            outer_radii = np.minimum(outer_radii, radius_limits)
            candidates = self._ring(
                points[active], inner_radii[active], outer_radii[active]
            )
            query_indices, rows = self._screen(
                candidates, queries[active], (kth_scores - tolerances)[active]
            )
            query_indices = active[query_indices]
            exact_scores = self._verify(queries, query_indices, rows)
            is_match = (exact_scores >= kth_scores[query_indices]) & (
                self.ids[rows] != query_ids[query_indices]
            )
            ids, scores = _merge_top_k(
                ids,
                scores,
                query_indices[is_match],
                self.ids[rows[is_match]],
                exact_scores[is_match],
            )
            inner_radii[active], outer_radii = outer_radii[active], 3 * outer_radii

    def _first_radii(self, points: np.ndarray) -> np.ndarray:
        """Estimate each point's initial search radius as the squared distance to its leaf's centroid."""
        centroids = np.array(
            [self.points[rows].sum(axis=0) / max(len(rows), 1) for rows in self.leaves]
        )
        return (
            _norms(points - centroids[self.tree.leaf_of(points)]) ** 2
            + _ROUNDING_TOLERANCE
        )

    def _ring(
        self, points: np.ndarray, inner_radii: np.ndarray, outer_radii: np.ndarray
    ) -> Iterator[Candidates]:
        """Yield, per leaf, the pairs whose squared projected distance is in ``(inner_radii, outer_radii]``."""
        query_indices, leaves = self.tree.leaves_within(points, outer_radii)
        queries_by_leaf = np.split(
            query_indices[np.argsort(leaves, kind="stable")],
            np.cumsum(np.bincount(leaves))[:-1],
        )
        # A query point's squared norm is constant across its distances, so subtract it from the radii instead.
        inner_radii, outer_radii = (
            radii - (points**2).sum(axis=1) for radii in (inner_radii, outer_radii)
        )
        for leaf_queries, rows in zip(queries_by_leaf, self.leaves):
            leaf_points = self.points[rows]
            distances = points[leaf_queries] @ (-2 * leaf_points.T) + (
                leaf_points**2
            ).sum(axis=1)
            yield Candidates(
                leaf_queries,
                rows,
                (distances > inner_radii[leaf_queries, None])
                & (distances <= outer_radii[leaf_queries, None]),
            )

    def _screen(
        self,
        candidates: Iterable[Candidates],
        queries: np.ndarray,
        min_scores: np.ndarray,
    ) -> np.ndarray:
        """Return candidate query-row pairs. In dense leaves, a matrix product prunes those below ``min_scores``."""
        pairs = []
        for leaf_queries, rows, in_ring in candidates:
            if len(
                dense := np.flatnonzero(
                    np.count_nonzero(in_ring, axis=1) > _DENSE_SHARE * len(rows)
                )
            ):
                self.n_verified += len(dense) * len(rows)
                in_ring[dense] &= (
                    queries[leaf_queries[dense]] @ self.vectors[rows].T
                    >= min_scores[leaf_queries[dense], None]
                )
            query_positions, row_positions = np.unravel_index(
                np.flatnonzero(in_ring), in_ring.shape
            )
            pairs.append(
                np.array([leaf_queries[query_positions], rows[row_positions]], np.int32)
            )
        return np.concatenate(pairs, axis=1)

    def _verify(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores per pair. Matrix product rounding varies by position, so duplicates wouldn't tie."""
        self.n_verified += len(rows)
        exact_scores = np.empty(len(rows))
        chunk_size = _VALUES_PER_BATCH // queries.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            exact_scores[chunk] = np.einsum(
                "ij,ij->i",
                queries.take(query_indices[chunk], 0),
                self.vectors.take(rows[chunk], 0),
            )
        return exact_scores


def _add_home_shard(rows: DataFrame, layout: Broadcast, are_queries: bool) -> DataFrame:
    def assign_shards(embeddings: pa.Array, id_hashes: pa.Array) -> pa.Array:
        projection = layout.value.projection
        points = projection.points(projection.dense(embeddings), are_queries)
        return ragged.as_struct(
            shard=layout.value.home_shards(points, id_hashes.to_numpy())
        )

    return add_columns(
        rows.select("vec_id", "embedding"),
        "shard int",
        assign_shards,
        "embedding",
        F.xxhash64("vec_id"),
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout, k: int, is_home: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``_SEARCH_RESULT_SCHEMA`` batches. Expects the shard's vectors first, then any queries with a ``bound``."""
    projection = layout.projection
    vector_batches = []
    index = None
    for batch in batches:
        n_vectors = batch["bound"].null_count
        if not index:
            vector_batches.append(batch[:n_vectors])
            if n_vectors == len(batch):
                continue
            shard_vectors = pa.concat_batches(vector_batches)
            index = ShardIndex(
                projection,
                shard_vectors["vec_id"].to_numpy(),
                projection.dense(shard_vectors["embedding"]),
            )
        chunk_size = _PAIR_BATCH_SIZE // max(len(index.ids), 16 * layout.n_shards) + 1
        for query_batch in (
            batch[start : start + chunk_size]
            for start in range(n_vectors, len(batch), chunk_size)
        ):
            queries = projection.dense(query_batch["embedding"])
            ids, scores = index.search(
                query_batch["vec_id"].to_numpy(),
                queries,
                query_batch["bound"].to_numpy(),
                k,
            )
            fanout_shards = pa.nulls(len(query_batch), pa.list_(pa.int32()))
            if is_home:
                fanout_shards = layout.further_shards(
                    queries, scores[:, -1], query_batch["shard"][0].as_py()
                )
            is_match = scores > -np.inf
            offsets = ragged.lengths_to_offsets(is_match.sum(axis=1))
            yield pa.record_batch(
                {
                    "vec_id": query_batch["vec_id"],
                    "ids": ragged.as_lists(ids[is_match], offsets),
                    "scores": ragged.as_lists(scores[is_match], offsets),
                    "further": fanout_shards,
                    "bound": scores[:, -1],
                }
            )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    norm_expr = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    return (
        rows.selectExpr(
            "bigint(vec_id) AS vec_id",
            "embedding",
            f"explode(array({norm_expr})) AS norm",
        )
        .where("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")
        .groupBy("vec_id")
        .agg(F.min(F.struct("embedding", "norm")).alias("least"))
        .select("vec_id", "least.*")
    )


def _fit_layout(
    index_df: DataFrame, n_rows: int, projection: Projection, n_shards: int
) -> ShardLayout:
    """Fit cells of about one shard each. A cell that can't be split (e.g. many duplicates) spans several shards."""

    def project(embeddings: pa.Array) -> pa.Array:
        points = projection.points(projection.dense(embeddings), are_queries=False)
        return ragged.as_struct(
            point=ragged.as_lists(
                points.ravel(), np.arange(len(points) + 1) * points.shape[1]
            )
        )

    sample_df = index_df.where(is_sampled("vec_id", SAMPLE_ROWS / n_rows))
    projected_df = add_columns(
        sample_df, "point array<double>", project, "embedding"
    ).select("vec_id", "point")
    points = (
        projected_df.orderBy(F.xxhash64("vec_id"))
        .limit(SAMPLE_ROWS)
        .toArrow()["point"]
        .combine_chunks()
    )
    points = points.flatten().to_numpy().reshape(len(points), -1)
    cells, _ = KdTree.build(
        points, min(n_shards, len(points) // _SAMPLED_PER_CELL).bit_length() - 1
    )
    cell_fractions = np.bincount(
        cells.leaf_of(points), minlength=2**cells.depth
    ) / len(points)
    return ShardLayout(
        projection,
        cells,
        ragged.lengths_to_offsets(
            np.maximum(np.rint(cell_fractions * n_shards).astype(int), 1)
        ),
    )


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    query_indices: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
):
    """Merge new candidates into each query's top-k ids and scores."""
    n_queries, k = ids.shape
    query_indices = np.concatenate([np.repeat(np.arange(n_queries), k), query_indices])
    ids = np.concatenate([ids.ravel(), new_ids])
    scores = np.concatenate([scores.ravel(), new_scores])
    group_starts = ragged.lengths_to_offsets(np.bincount(query_indices))[:-1]
    top_k = np.lexsort((ids, -scores, query_indices))[
        group_starts[:, None] + np.arange(k)
    ]
    return ids[top_k], scores[top_k]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.finfo(float).tiny
    )
