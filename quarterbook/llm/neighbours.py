"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects unit vectors on random Gaussian directions and cuts every
projection into cells of equal width; a bucket is one cell per direction.  A
query visits not just its own bucket but the perturbed buckets around it, in
the order of how likely a neighbour fell there, and ranks all rows found in
them by their exact cosine.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.shared import EMBEDDINGS, map_batches, stored
from quarterbook.llm.vectors import rows_of, usable, vector_type
from quarterbook.tables import read_table

DIRECTIONS = 10
WIDTH = 2.5
_REACH = 2  # cells to either side that a probe may move in one direction


@functools.lru_cache(maxsize=64)
def _table(dimension: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([dimension, number])
    return rng.normal(size=(dimension, DIRECTIONS)), rng.random(DIRECTIONS) * WIDTH


def _bucket(cells: np.ndarray, number: int) -> np.ndarray:
    """One long per row of cells: four bits for each direction, and the table's number above them.

    Projections of unit vectors stay within a few cells of zero; the outermost
    cells take whatever lies beyond.
    """
    parts = np.clip(cells.astype(np.int64) + 8, 0, 15)
    return (parts << 4 * np.arange(DIRECTIONS)).sum(axis=-1) | number << 4 * DIRECTIONS


def _normal(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(z / math.sqrt(2)))


def own_buckets(unit: np.ndarray, tables: int) -> np.ndarray:
    """The bucket of each unit vector in every table."""
    found = []
    for number in range(tables):
        directions, offset = _table(unit.shape[1], number)
        found.append(_bucket(np.floor((unit @ directions + offset) / WIDTH), number))
    return np.stack(found, axis=1)


def probed_buckets(unit: np.ndarray, tables: int, probes: int, distance: float) -> np.ndarray:
    """For each query the ``probes`` buckets of every table that likeliest hold a neighbour.

    A neighbour at ``distance`` has normally distributed projections around
    the query's, which gives each cell its chance; a bucket's chance is their
    product.  Directions are joined one at a time, and the best ``probes`` so
    far always hold the beginnings of the best ones.
    """
    steps, found = np.arange(-_REACH, _REACH + 1), []
    for number in range(tables):
        directions, offset = _table(unit.shape[1], number)
        at = (unit @ directions + offset) / WIDTH
        cells = np.floor(at)[:, :, None] + steps
        low = (cells - at[:, :, None]) * WIDTH / distance
        chance = np.log(_normal(low + WIDTH / distance) - _normal(low) + 1e-12)
        best, chosen = chance[:, 0], cells[:, 0, :, None]
        for d in range(1, DIRECTIONS):
            joined = (best[:, :, None] + chance[:, d, None, :]).reshape(len(unit), -1)
            top = np.argsort(-joined, axis=1, kind="stable")[:, :probes]
            best = np.take_along_axis(joined, top, axis=1)
            before = np.take_along_axis(chosen, (top // len(steps))[:, :, None], axis=1)
            now = np.take_along_axis(cells[:, d], top % len(steps), axis=1)
            chosen = np.concatenate([before, now[:, :, None]], axis=2)
        found.append(_bucket(chosen, number))
    return np.concatenate(found, axis=1)


def split_places(index: DataFrame, queries: DataFrame, most_rows: int, most_queries: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with the ``part`` of the rows and the ``share`` of the queries that meet in one task.

    The number of parts and shares follows from the rows and queries counted at each ``place``.
    """
    held = index.groupBy("place").agg(F.ceil(F.count("*") / most_rows).cast("int").alias("parts"))
    asked = queries.groupBy("place").agg(F.ceil(F.count("*") / most_queries).cast("int").alias("shares"))
    sizes = F.broadcast(stored(held.join(asked, "place"), "place-sizes"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        one = F.pmod(F.xxhash64("row"), F.col(f"{own}s")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        return table.join(sizes, "place").withColumn(own, one).withColumn(other, every).drop("parts", "shares", "row")

    return dealt(index, "part", "share"), dealt(queries, "share", "part")


def nearest(
    embeddings: DataFrame, is_query: Column, k: int = 5, tables: int = 6, probes: int = 300, distance: float = 1.1,
    shard_rows: int = 20_000, shard_queries: int = 5_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query row of ``vec_id, embedding``.

    Nearness is the cosine in double precision, ties going to the smaller id;
    a query's own id is no candidate.  Vectors without a direction take no part
    and vectors are compared only with those of the same length.  ``distance``
    is the Euclidean distance of unit vectors at which neighbours are expected.

    Buckets are dealt to places of about ``shard_rows`` rows.  Where a crowded
    bucket makes a place larger, its rows are split over as many tasks as they
    need, and so are its queries beyond ``shard_queries``; every part of the
    queries meets every part of the rows, and each task returns only its ``k`` best.
    Queries whose buckets hold fewer than ``k`` rows are compared with all rows.
    """
    spark, kind = embeddings.sparkSession, vector_type(embeddings, "embedding")
    ship_package(spark)
    chosen = embeddings.filter(usable("embedding")).select("vec_id", "embedding", is_query.alias("asked"))
    rows = stored(chosen.withColumn("row", F.monotonically_increasing_id()), "vectors")
    places = max(4, -(-rows.count() * tables // shard_rows))

    def deal(batches, asking):
        for batch in batches:
            blobs = [np.asarray(v, kind).tobytes() for v in batch.column("embedding").to_pylist()]
            ids, numbers = batch.column("vec_id").to_pylist(), batch.column("row").to_pylist()
            for size in {len(b) for b in blobs}:
                own = [i for i, b in enumerate(blobs) if len(b) == size]
                for at in range(0, len(own), 256):
                    some = own[at : at + 256]
                    unit = rows_of([blobs[i] for i in some], kind)
                    buckets = probed_buckets(unit, tables, probes, distance) if asking else own_buckets(unit, tables)
                    out: dict[str, list] = {"place": [], "row": [], "vec_id": [], "vector": [], "buckets": []}
                    for i, keys, at_place in zip(some, buckets, buckets % 1_000_003 % places):
                        for place in np.unique(at_place):
                            out["place"].append(int(place))
                            out["row"].append(numbers[i])
                            out["vec_id"].append(ids[i])
                            out["vector"].append(blobs[i])
                            out["buckets"].append(keys[at_place == place].tolist())
                    yield out

    layout = "place int, row long, vec_id long, vector binary, buckets array<long>"
    vectors = rows.select("row", "vec_id", "embedding")
    index = map_batches(vectors, lambda b: deal(b, False), layout)
    queries = stored(map_batches(rows.filter("asked").select(vectors.columns), lambda b: deal(b, True), layout), "probes")

    def in_one_bucket(batches):
        for batch in batches:
            blobs = [np.asarray(v, kind).tobytes() for v in batch.column("embedding").to_pylist()]
            same = {"place": [0] * len(blobs), "vector": blobs, "buckets": [[0]] * len(blobs)}
            yield same | {"row": batch.column("row"), "vec_id": batch.column("vec_id")}

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size in set(map(len, right["vector"])):
            own, asked = left[left["vector"].map(len) == size], right[right["vector"].map(len) == size]
            if own.empty:
                continue
            unit, ids = rows_of(list(own["vector"]), kind), own["vec_id"].to_numpy()
            held = np.array([len(b) for b in own["buckets"]])
            keys, holder = np.concatenate(list(own["buckets"])), np.repeat(np.arange(len(own)), held)
            order = np.argsort(keys, kind="stable")
            keys, holder = keys[order], holder[order]
            for query, vector, buckets in zip(asked["vec_id"], rows_of(list(asked["vector"]), kind), asked["buckets"]):
                starts, ends = np.searchsorted(keys, buckets), np.searchsorted(keys, buckets, "right")
                spans = [holder[a:b] for a, b in zip(starts, ends) if a < b]
                if not spans:
                    continue
                near = np.unique(np.concatenate(spans))
                near = near[ids[near] != query]
                score = np.einsum("ij,j->i", unit[near], vector)
                top = np.lexsort((ids[near], -score))[:k]
                found += [(query, ids[near[i]], score[i]) for i in top]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def ranked(index: DataFrame, queries: DataFrame) -> DataFrame:
        index, queries = split_places(index, queries, shard_rows, shard_queries)
        found = (
            index.groupBy("place", "part", "share").cogroup(queries.groupBy("place", "part", "share"))
            .applyInPandas(search, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    best = stored(ranked(index, queries), "neighbours")
    served = best.filter(F.col("rank") == k).select("query_id")
    short = rows.filter("asked").join(served, F.col("vec_id") == F.col("query_id"), "left_anti").select(vectors.columns)
    if short.isEmpty():
        return best
    again = ranked(map_batches(vectors, in_one_bucket, layout), map_batches(short, in_one_bucket, layout))
    return best.join(served, "query_id", "left_semi").union(again)


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of the embeddings table."""
    return nearest(read_table(spark, root, EMBEDDINGS), F.col("vec_id") % 50 == 0)
