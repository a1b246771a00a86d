"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at most ``radius`` bits apart share a value within half that
distance of both.  Every fingerprint therefore emits all variants of itself
within half the radius; rows shuffled on the variant meet there, and only
those pairs are verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.components import connected_components
from quarterbook.llm.shared import DOCUMENTS, map_batches, stored, unused_name
from quarterbook.tables import read_table

BITS = 64
SEED = 42


def simhash(text: str | None, shingle: int = 4) -> int:
    """Majority bits of the XXH64 of all word shingles, as a signed 64-bit integer.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) >= shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, ones, step = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), 1 << 16
    for at in range(0, len(starts), step):
        spans = zip(starts[at : at + step].tolist(), ends[at : at + step].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def simhash_column(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("string"))


def ball(bits: list[int], radius: int) -> np.ndarray:
    """All masks that flip at most ``radius`` of ``bits``."""
    flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]
    return np.array(flips, dtype=np.uint64)


def _meeting(values: DataFrame, masks: list[tuple[int, int, np.ndarray]], gather) -> DataFrame:
    """Emit variants of ``value``, shuffle on them and run ``gather`` on the sorted rows of each partition.

    ``masks``: bits to keep, a mark to set in place of the others, and flips.
    """

    def emit(batches):
        for batch in batches:
            found = batch.column("value").to_numpy().view(np.uint64)
            for at in range(0, len(found), 1024):
                some = found[at : at + 1024]
                for keep, mark, flips in masks:
                    keys = ((some & np.uint64(keep)) | np.uint64(mark))[:, None] ^ flips[None, :]
                    yield {"key": keys.ravel().view(np.int64), "value": np.repeat(some, len(flips)).view(np.int64)}

    def meet(batches):
        parts = [(b.column("key").to_numpy(), b.column("value").to_numpy()) for b in batches]
        if not parts:
            return
        keys, found = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((found, keys))
        keys, found = keys[order], found[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        yield gather(first, found)

    emitted = map_batches(values, emit, "key long, value long").repartition("key")
    return map_batches(emitted, meet, "a long, b long")


def linked_fingerprints(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct values at most ``radius`` bits apart.

    All values that share a variant are within ``radius`` of each other, so
    each links to the smallest of them instead of to all.  At most one value
    per flip can share a variant, which bounds every group by the ball's size.

    Most fingerprints have no neighbour, and a coarser meeting finds out
    first: of three blocks of bits one holds at least a third of the
    differences, so without that block neighbours meet within half of the rest.
    """
    rest = radius - -(-radius // 3)
    blocks = [list(b) for b in np.array_split(np.arange(BITS), 3)]
    coarse = []
    for k, dropped in enumerate(blocks):
        kept = [int(b) for b in range(BITS) if b not in dropped]
        coarse.append((sum(1 << b for b in kept), k << int(dropped[0]), ball(kept, (rest + 1) // 2)))

    def company(first, found):
        alone = first & np.append(first[1:], True)
        near = np.unique(found[~alone])
        return {"a": near, "b": near}

    def to_smallest(first, found):
        smallest = found[np.flatnonzero(first)][np.cumsum(first) - 1]
        near = np.bitwise_count((found ^ smallest).view(np.uint64)) <= radius
        pairs = np.unique(np.stack([found, smallest], axis=1)[near & (found != smallest)], axis=0)
        return {"a": pairs[:, 0], "b": pairs[:, 1]}

    values = fingerprints.select(F.col("fingerprint").alias("value")).distinct()
    near = _meeting(values, coarse, company).select(F.col("a").alias("value")).distinct()
    everything = [((1 << BITS) - 1, 0, ball(list(range(BITS)), (radius + 1) // 2))]
    return _meeting(near, everything, to_smallest).distinct()


def _groups(signed: DataFrame, member: str, radius: int) -> DataFrame:
    """``fingerprint, component_id``: the smallest ``member`` of all rows linked to each fingerprint."""
    first = signed.groupBy("fingerprint").agg(F.min(member).alias("first"))
    roots = connected_components(linked_fingerprints(signed, radius))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select(F.col("fingerprint").alias("of"), "component_id")


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id``
    is the smallest id reachable, itself included.  Null, empty and blank texts
    share the fingerprint zero; repeated rows all appear; a null id counts only
    where a group has no other.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    signed = stored(
        documents.select(F.col("doc_id"), simhash_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints"
    )
    groups = _groups(signed, "doc_id", radius)
    return signed.join(groups, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.format_string("%016x", "fingerprint").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``documents`` with one row left of each group of near-duplicates, the one with the smallest id."""
    ship_package(documents.sparkSession)
    row, mark = unused_name(documents, "row"), unused_name(documents, "fingerprint")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.monotonically_increasing_id())
    rows = stored(
        documents.withColumns({row: order, mark: simhash_column(F.col("text"), shingle)}), "signed-documents"
    )
    groups = _groups(rows.select(F.col(row).alias("member"), F.col(mark).alias("fingerprint")), "member", radius)
    kept = groups.select(F.col("component_id").alias("kept")).distinct()
    return rows.join(kept, F.col(row) == F.col("kept"), "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(read_table(spark, root, DOCUMENTS))
