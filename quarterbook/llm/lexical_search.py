"""Ranked lexical search: the documents that share the rarest words with a query.

Documents are ranked by a sum over the query's terms of term weight times a
saturating function of the term's count, all in integers.  Each task holds the
postings of a run of documents and takes a query's terms one at a time, rarest
first.  A document gets an accumulator when a term first finds it, until the
terms still to come can't lift a new document to the k-th best partial score;
from then on only documents that have one are updated, exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.llm.shared import DOCUMENTS, map_batches, stored
from quarterbook.tables import read_table

BENCHMARK = "benchmark"

# Bytes of ASCII that are neither letter nor digit end a term; upper-case letters become lower-case.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order: runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return text.encode().translate(_FOLDED).split() if text else []


def postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: for each document with a term, those of its terms that are in ``numbers``."""

    def work(batches):
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "length": [], "terms": [], "counts": []}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                if not words:
                    continue
                found = {numbers[w]: c for w, c in Counter(words).items() if w in numbers}
                for name, value in zip(out, (doc_id, len(words), list(found), list(found.values()))):
                    out[name].append(value)
            yield out

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, work, "doc_id long, length long, terms array<int>, counts array<long>")


class TermIndex:
    """Postings of a run of documents: for each term its documents and what it adds to their scores."""

    def __init__(self, doc_ids, lengths, held, terms, counts, weights: np.ndarray, documents: int, all_terms: int):
        self.doc_ids = doc_ids
        norm = 100 - 90 + (90 * lengths * documents) // all_terms
        owner = np.repeat(np.arange(len(doc_ids)), held)
        order = np.argsort(terms, kind="stable")
        terms, counts, self.owner = terms[order], counts[order], owner[order]
        self.gains = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[self.owner]))
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        most = np.maximum.reduceat(self.gains, starts) if len(starts) else starts
        self.spans = {t: (a, b, m) for t, a, b, m in zip(terms[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(terms)], most.tolist())}
        self.scores = np.zeros(len(doc_ids), np.int64)
        self.open = np.zeros(len(doc_ids), bool)

    def search(self, query: list[int], k: int, beat: int = 0) -> list[tuple[int, int]]:
        """``(score, -doc_id)`` of the ``k`` best documents for terms given rarest first; some below ``beat`` may lack."""
        spans = [self.spans[t] for t in query if t in self.spans]
        ahead, creating, held = sum(s[2] for s in spans), True, []
        for start, end, most in spans:
            own, gains = self.owner[start:end], self.gains[start:end]
            if creating and ahead < max(beat, self._kth(held, k)):
                creating = False
            if creating:
                new = own[~self.open[own]]
                self.open[new] = True
                held.append(new)
            else:
                known = self.open[own]
                own, gains = own[known], gains[known]
            self.scores[own] += gains
            ahead -= most
        if not held:
            return []
        found = np.concatenate(held)
        scores = self.scores[found]
        good = scores >= max(1, beat, self._kth(held, k))
        best = heapq.nlargest(k, zip(scores[good].tolist(), (-self.doc_ids[found[good]]).tolist()))
        self.scores[found], self.open[found] = 0, False
        return best

    def _kth(self, held: list[np.ndarray], k: int) -> int:
        """The k-th best partial score so far, 0 if there are fewer."""
        if sum(map(len, held)) < k:
            return 0
        scores = self.scores[np.concatenate(held)]
        return int(np.partition(scores, len(scores) - k)[len(scores) - k])


def search_block(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search for one block of queries, small enough to be broadcast with its terms."""
    texts: dict[int | None, set[bytes]] = {}
    for row in queries.collect():
        texts.setdefault(row.item_id, set()).update(terms_of(row.text))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
    held = stored(postings(documents, numbers), "postings")
    sizes = held.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * sizes.documents + 2) / (2 * int(d) + 1))) for d in holding], np.int64)
    items = [(i, sorted((numbers[t] for t in own), key=lambda t: (holding[t], t))) for i, own in texts.items()]

    def work(batches):
        best: dict[int | None, list[tuple[int, int]]] = {i: [] for i, _ in items}
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids, lengths = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "length"))
            terms, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            each = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            index = TermIndex(doc_ids, lengths, each, terms, counts, weights, sizes.documents, sizes.terms)
            for item, query in items:
                before = best[item]
                found = index.search(query, k, before[-1][0] if len(before) == k else 0)
                best[item] = heapq.nlargest(k, before + found) if found else before
        rows = [(item, -doc, score) for item, found in best.items() for score, doc in found]
        yield dict(zip(("item_id", "doc_id", "score"), map(list, zip(*rows)))) if rows else {"item_id": [], "doc_id": [], "score": []}

    return map_batches(held.filter(F.col("doc_id").isNotNull()), work, "item_id long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for each query item.

    ``documents`` has ``doc_id, text`` and ``queries`` has ``item_id, text``;
    other columns are ignored.  Equal scores go to the smaller id.  Every
    document counts in the statistics; one without an id is never returned.
    Each row of a repeated document is ranked by itself.  Rows that share an
    item id, or have none, are one item with the terms of all.  Texts without a
    term, null ones included, find nothing and are not found.

    Queries are searched in blocks of about ``block_bytes`` of text, which is
    all that tasks receive beside their own documents.
    """
    size = queries.agg(F.sum(F.octet_length("text")).alias("bytes")).first().bytes or 0
    blocks = max(1, -(-size // block_bytes))
    chosen = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        own = chosen.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else chosen
        part = search_block(documents, own, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item."""
    return search(read_table(spark, root, DOCUMENTS), read_table(spark, root, BENCHMARK))
