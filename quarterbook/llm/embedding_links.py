"""Links between near-equal embeddings, found with spherical-cap filters.

A random product code spreads filter directions over the sphere: the space is
cut into two random halves, and every pair of one codeword from each half's code
is a direction.  Each vector is list-decoded to the directions it leans towards
most.  Vectors that share a filter meet there, and their cosine decides.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.components import connected_components
from quarterbook.llm.shared import EMBEDDINGS, map_batches, stored
from quarterbook.llm.vectors import rows_of, usable, vector_type
from quarterbook.tables import read_table


@functools.lru_cache(maxsize=8)
def _codes(dimension: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of two random subspaces that are orthogonal to each other and halve the space.

    Subspaces along the axes would leave vectors with an empty half, such as
    zero-padded ones, with a single codeword to tell them apart.
    """
    rng = np.random.default_rng(dimension)
    turned, _ = np.linalg.qr(rng.normal(size=(dimension, dimension)))
    codes = []
    for axes in np.array_split(turned, 2, axis=1):
        code = rng.normal(size=(words, axes.shape[1])) @ axes.T
        codes.append(np.round(code / np.linalg.norm(code, axis=1, keepdims=True) * 1024))
    return codes[0], codes[1]


def cap_filters(unit: np.ndarray, words: int, most: int) -> np.ndarray:
    """The ``most`` filters with the largest inner product for each unit vector.

    Whole-number arithmetic makes the result the same in every task.  A sum in
    the top ``most`` has both parts in the top ``most`` of their blocks.
    """
    n, dimension = unit.shape
    whole = np.round(unit * (1 << 20))
    if dimension == 1:
        whole = np.concatenate([whole, np.zeros((n, 1))], axis=1)
        dimension = 2
    most_each = min(most, words)
    tops, sums = [], []
    for code in _codes(dimension, words):
        scores = whole @ code.T
        top = np.argsort(-scores, axis=1, kind="stable")[:, :most_each]
        tops.append(top)
        sums.append(np.take_along_axis(scores, top, axis=1))
    total = (sums[0][:, :, None] + sums[1][:, None, :]).reshape(n, -1)
    best = np.argsort(-total, axis=1, kind="stable")[:, :most]
    first = np.take_along_axis(tops[0], best // most_each, axis=1)
    return first * words + np.take_along_axis(tops[1], best % most_each, axis=1)


def _roots(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Smallest name reachable from each row of a symmetric matrix of links."""
    roots = names
    while True:
        reached = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
        if (reached == roots).all():
            return roots
        roots = reached


def embedding_links(embeddings: DataFrame, least: float = 0.95, filters: int = 32, block: int = 2000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors link at a cosine of ``least`` or more in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable and ``kept`` marks the row that has it.  Vectors
    without a direction, null ones among them, link with nothing; vectors of
    different lengths never link; equal vectors count each.  Other columns are
    ignored.

    Equal vectors enter once with their number.  A filter with more than
    ``block`` vectors is split, and its blocks are compared in pairs by
    different tasks, so no group is gathered whole and no pair is written out.
    """
    kind = vector_type(embeddings, "embedding")
    rows = embeddings.select("vec_id", "embedding")
    distinct = stored(
        rows.filter(usable("embedding"))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    words = max(64, math.isqrt(2 * distinct.count()) + 1)

    def decode(batches):
        for batch in batches:
            blobs = [np.asarray(v, kind).tobytes() for v in batch.column("embedding").to_pylist()]
            found: list = [None] * len(blobs)
            for size in {len(b) for b in blobs}:
                own = [i for i, b in enumerate(blobs) if len(b) == size]
                for at in range(0, len(own), 1024):
                    some = own[at : at + 1024]
                    caps = cap_filters(rows_of([blobs[i] for i in some], kind), words, filters) + (size << 36)
                    for i, row in zip(some, caps.tolist()):
                        found[i] = row
            yield {"node": batch.column("node"), "copies": batch.column("copies"), "vector": blobs, "filters": found}

    decoded = stored(
        map_batches(distinct, decode, "node long, copies long, vector binary, filters array<long>"), "cap-filters"
    )
    placed = decoded.withColumn("filter", F.explode("filters")).drop("filters")
    crowded = placed.groupBy("filter").count().filter(F.col("count") > block)
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    split = (
        placed.join(crowded, "filter", "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("filter", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "copies", "vector")
    )

    def compare(batches):
        table: dict[str, list] = {}
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                table.setdefault(name, []).extend(column.to_pylist() if name == "vector" else [column.to_numpy()])
        if not table:
            return
        keys = {k: np.concatenate(table[k]) for k in ("filter", "low", "high", "part", "node", "copies")}
        order = np.lexsort((keys["node"], keys["high"], keys["low"], keys["filter"]))
        sorted_keys = np.stack([keys[k][order] for k in ("filter", "low", "high")])
        edges = np.flatnonzero((sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)) + 1
        for own in np.split(order, edges):
            if len(own) < 2:
                continue
            unit = rows_of([table["vector"][i] for i in own], kind)
            linked = unit @ unit.T >= least
            np.fill_diagonal(linked, False)
            if keys["low"][own[0]] != keys["high"][own[0]]:
                linked &= keys["part"][own][:, None] != keys["part"][own]
            near = linked.any(axis=1)
            if not near.any():
                continue
            own, unit, linked = own[near], unit[near], linked[near][:, near]
            # A pair that shares several filters counts in the lowest of them.
            caps = cap_filters(unit, words, filters)
            lower = caps < (keys["filter"][own[0]] & ((1 << 36) - 1))
            names = np.unique(caps[lower])
            shared = np.zeros((len(own), len(names)), np.float32)
            shared[np.nonzero(lower)[0], np.searchsorted(names, caps[lower])] = 1
            counted = linked & (shared @ shared.T == 0)
            yield {"a": keys["node"][own], "b": _roots(linked, keys["node"][own]), "links": counted @ keys["copies"][own]}

    found = stored(
        map_batches(split.repartition("filter", "low", "high"), compare, "a long, b long, links long"), "vector-links"
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    nodes = (
        distinct.join(links, F.col("node") == F.col("a"), "left").drop("a")
        .join(roots.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = nodes.groupBy("root").agg(F.min("first").alias("smallest"))
    known = nodes.join(smallest, "root").select(
        F.col("embedding").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "smallest"
    )
    return (
        rows.withColumn("embedding", F.when(usable("embedding"), F.col("embedding")))
        .join(known, F.col("embedding") == F.col("same"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-equal vectors over the whole embeddings table."""
    return embedding_links(read_table(spark, root, EMBEDDINGS))
