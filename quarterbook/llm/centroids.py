"""Exact k-means clustering that compares each vector with few centroids.

Every vector remembers its nearest and second-nearest centroid and two bounds:
at most how far the first is, and at least how far any other.  Where the bounds
can't settle a round, the search starts from the closer of the two remembered
centroids and walks that one's neighbours from near to far.  It ends as soon as
a neighbour lies outside the ball that could still hold one of the two nearest,
a ball that shrinks with each closer centroid found.  Bounds are floating-point
numbers with some slack; whatever they leave is compared in integers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.shared import EMBEDDINGS, discard, map_batches
from quarterbook.tables import read_table, run_folder

# Components stay within this, so that squared distances of up to 127 components fit 64 bits.
LARGEST = 1 << 27
_SLACK = 1e-9

STATE = "vec_id long, point array<int>, cluster int, second int, upper double, lower double, distance long"


@dataclass
class Centroids:
    """Centroids of one round: integer components, and how far each has moved since the round before."""

    points: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.points)
        gaps = np.stack([_squared(self.points, p) for p in self.points])
        self.gaps = np.sqrt(gaps.astype(np.float64))
        np.fill_diagonal(gaps, -1)
        self.near = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        # For each centroid the longest way that any other has moved.
        others = np.where(np.eye(k, dtype=bool), 0, self.moved)
        self.others_moved = others.max(axis=1)


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def _closer(distance: np.ndarray, number: np.ndarray, than: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (distance < than) | ((distance == than) & (number < other))


def _surely_nearest(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return upper * (1 + _SLACK) < lower * (1 - _SLACK)


def assign(
    points: np.ndarray, state: tuple[np.ndarray, ...] | None, centroids: Centroids, with_distance: bool = True
) -> tuple[np.ndarray, ...]:
    """``cluster, second, upper, lower, distance`` of each point, given those of the round before.

    ``distance`` is the exact squared distance to the nearest centroid, or -1
    where the bounds spared it and ``with_distance`` is false; of equally near
    centroids the smaller number wins.
    """
    n, k = len(points), len(centroids.points)
    if state is None:
        cluster, second = np.zeros(n, np.int64), np.full(n, min(1, k - 1))
        upper, lower = np.full(n, np.inf), np.zeros(n)
    else:
        cluster, second = state[0].astype(np.int64), state[1].astype(np.int64)
        upper, lower = state[2] + centroids.moved[cluster], state[3] - centroids.others_moved[cluster]
    distance = np.full(n, -1)
    due = np.arange(n) if with_distance else np.flatnonzero(~_surely_nearest(upper, lower))
    distance[due] = _squared(points[due], centroids.points[cluster[due]])
    upper[due] = np.sqrt(distance[due].astype(np.float64))
    rows = due[~_surely_nearest(upper[due], lower[due])] if k > 1 else due[:0]
    if len(rows):
        some = points[rows]
        first, next_ = cluster[rows], second[rows]
        best, after = distance[rows], _squared(some, centroids.points[next_])
        swap = _closer(after, next_, best, first)
        first, next_ = np.where(swap, next_, first), np.where(swap, first, next_)
        best, after = np.where(swap, after, best), np.where(swap, best, after)
        start, reach, other = first.copy(), np.sqrt(best.astype(np.float64)), next_.copy()
        open_ = np.arange(len(rows))
        for place in range(k - 1):
            found = centroids.near[start[open_], place]
            ball = (reach[open_] + np.sqrt(after[open_].astype(np.float64))) * (1 + _SLACK)
            inside = centroids.gaps[start[open_], found] * (1 - _SLACK) <= ball
            open_, found = open_[inside], found[inside]
            if not len(open_):
                break
            new = found != other[open_]
            at, found = open_[new], found[new]
            far = _squared(some[at], centroids.points[found])
            wins = _closer(far, found, best[at], first[at])
            places = ~wins & _closer(far, found, after[at], next_[at])
            won, placed = at[wins], at[places]
            next_[won], after[won] = first[won], best[won]
            first[won], best[won] = found[wins], far[wins]
            next_[placed], after[placed] = found[places], far[places]
        cluster[rows], second[rows], distance[rows] = first, next_, best
        upper[rows], lower[rows] = np.sqrt(best.astype(np.float64)), np.sqrt(after.astype(np.float64))
    return cluster, second, upper, lower, distance


def whole_points(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """``vec_id, point``: usable vectors of ``dimension`` components, each turned into ``floor(scale * x)``."""
    v = F.col("embedding").cast("array<double>")
    usable = (F.size(v) == dimension) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(v, whole).alias("point"))


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, *, dimension: int = 64, scale: int = 256, seed: str = "2"
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored.  Vectors
    that are null, hold null or non-finite components or have another number of
    components are left out; components beyond ``LARGEST`` count as that.  The
    first centroids are the vectors whose ids, after ``seed:``, have the
    smallest SHA-256; fewer vectors than ``clusters`` give as many clusters.
    Each round assigns all vectors, then moves every centroid that has any to
    the floor of their mean.  Repeated rows count as often as they occur.

    A round stores the vectors with their bounds once, and the round before is
    removed.  Only sums per cluster reach the driver.
    """
    spark = vectors.sparkSession
    points = whole_points(vectors, dimension, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "vec_id", "point").limit(clusters).collect()
    held = np.array([r.point for r in first], np.int64).reshape(-1, dimension)
    centroids = Centroids(held, np.zeros(len(held))) if len(held) else None
    state, folder = points, None
    for number in range(rounds + 1):
        folder_before, folder = folder, run_folder(spark, f"clusters-{number}")
        assigned(state, centroids, dimension, number == rounds).write.parquet(folder)
        state = spark.read.schema(STATE).parquet(folder)
        if folder_before:
            discard(spark, folder_before)
        if number < rounds and centroids:
            centroids = moved_centroids(state, centroids)
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    whole = sum(r.cluster_inertia for r in inertia)
    described = [
        (r.cluster, r.cluster_inertia, whole, hashlib.sha256(",".join(map(str, centroids.points[r.cluster].tolist())).encode()).hexdigest())
        for r in inertia
    ]
    per_cluster = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def assigned(state: DataFrame, centroids: Centroids | None, dimension: int, with_distance: bool) -> DataFrame:
    """All vectors with their nearest centroid and bounds, from those of the round before if it left any."""

    def work(batches):
        for batch in batches:
            if not batch.num_rows or centroids is None:
                continue
            points = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension).astype(np.int64)
            before = None
            if "cluster" in batch.schema.names:
                before = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "second", "upper", "lower"))
            cluster, second, upper, lower, distance = assign(points, before, centroids, with_distance)
            yield {
                "vec_id": batch.column("vec_id"), "point": batch.column("point"), "cluster": cluster.astype(np.int32),
                "second": second.astype(np.int32), "upper": upper, "lower": lower, "distance": distance,
            }

    return map_batches(state, work, STATE)


def moved_centroids(state: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the floor of their vectors' mean; those without vectors stay."""
    dimension = centroids.points.shape[1]
    sums = [F.sum(F.get("point", i)).alias(f"sum{i}") for i in range(dimension)]
    points = centroids.points.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("held"), *sums).collect():
        points[row.cluster] = [row[f"sum{i}"] // row.held for i in range(dimension)]
    moved = np.sqrt(_squared(points, centroids.points).astype(np.float64)) * (1 + _SLACK)
    return Centroids(points, moved)


def cluster_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the embeddings table after five rounds."""
    return cluster_vectors(read_table(spark, root, EMBEDDINGS), clusters=40, rounds=5)
