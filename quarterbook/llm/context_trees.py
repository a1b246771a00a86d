"""Language-model scores by context-tree weighting.

A text is coded byte by byte and each byte as eight binary decisions.  The
context of a decision is the byte's earlier bits and up to ``DEPTH`` bytes
before it.  Every context depth has its own Krichevsky-Trofimov estimate; the
tree of contexts weighs them by how well each depth explains the training
texts.  A context that training never met has nothing to say, and the mix ends
above it.

Texts are read in blocks.  Each block counts its distinct steps (a byte and
the ``DEPTH`` bytes before it, one 64-bit number) and words, and sends them as
packed arrays to shards of the corpus-wide tables.  A shard adds up what the
blocks sent, one array after another, so its memory follows the distinct steps
and not the text.  Shards hold whole subtrees: all steps that share their last
two context bytes.  Back go the values that each block asked for.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.shared import DOCUMENTS, id_remainder, map_batches, stored
from quarterbook.tables import read_table

DEPTH = 6
_BACK = 7  # steps are cut from numbers of eight bytes
START, END = b"\n" * _BACK, b"\r"
_SLICE = 1 << 19
_LOG2 = math.log(2)
_STEPS, _WORDS, _TEXTS = 0, 1, 2


# --- packed arrays ---------------------------------------------------------------------------------------------------

def pack(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, equal bytes side by side, compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    size = 8 * int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending numbers, as steps from one to the next."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "<u8"), dtype=np.uint64)


def add_up(tables: list[tuple[np.ndarray, np.ndarray]], at_once: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """One table of ascending keys and counts from several such tables.

    One range of keys is added up after another, so that sorting them needs little memory.
    """
    if len(tables) == 1:
        return tables[0]
    cuts = max((keys for keys, _ in tables), key=len)[at_once::at_once]
    ranges = zip(*[zip(np.split(keys, at := np.searchsorted(keys, cuts)), np.split(counts, at)) for keys, counts in tables])
    added = []
    for own in ranges:
        keys, of = np.unique(np.concatenate([k for k, _ in own]), return_inverse=True)
        added.append((keys, np.bincount(of, np.concatenate([c for _, c in own]), len(keys)).astype(np.int64)))
    return tuple(map(np.concatenate, zip(*added)))


def add_up_all(tables: Iterable[tuple[np.ndarray, np.ndarray]], least_pending: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """As ``add_up``, for a stream of tables; no more keys wait than the sum holds, or a million."""
    held, pending = [], 0
    for table in tables:
        held.append(table)
        pending += len(table[0])
        if pending > max(least_pending, len(held[0][0])):
            held, pending = [add_up(held)], 0
    return add_up(held)


class Lookup:
    """Values by key: most keys sit alone in a slot of their own, the others are searched for."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]]):
        """Takes the keys and values out of ``tables``, so that they are not held twice."""
        keys, values = map(np.concatenate, zip(*tables))
        tables.clear()
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.place_at = np.zeros(1 << bits, np.int32)
        self.place_at[self._slots(self.keys)] = np.arange(len(keys), dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of keys that the table holds."""
        places = self.place_at[self._slots(keys)]
        others = np.flatnonzero(self.keys[places] != keys)
        places[others] = np.searchsorted(self.keys, keys[others])
        return self.values[places]


# --- steps of texts --------------------------------------------------------------------------------------------------

def steps_of(texts: Iterable[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The steps of texts of any length, half a million at a time.

    Yields the numbers of the texts at hand, where the steps of each start,
    and the steps: the coded byte lowest, the one before it next, and so on.
    """
    held, parts, size = [], [], 0
    for number, text in enumerate(texts):
        whole = START + text + END
        for at in range(0, len(text) + 1, _SLICE):
            part = whole[at : at + _SLICE + _BACK]
            held.append(number)
            parts.append(part)
            size += len(part)
            if size >= _SLICE:
                yield held, *_windows(parts)
                held, parts, size = [], [], 0
    if parts:
        yield held, *_windows(parts)


def _windows(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined, lengths = b"".join(parts), np.fromiter(map(len, parts), np.int64, len(parts))
    steps = np.ndarray((len(joined) - _BACK,), ">u8", joined, strides=(1,)) & np.uint64((1 << 8 * (DEPTH + 1)) - 1)
    own = np.ones(len(steps), bool)
    own[(np.cumsum(lengths)[:-1, None] - 1 - np.arange(_BACK)).ravel()] = False  # these reach into the next part
    return np.concatenate([[0], np.cumsum(lengths - _BACK)[:-1]]), steps[own].astype(np.uint64)


# --- the tree --------------------------------------------------------------------------------------------------------

_SMALL = 1 << 12
_AT_HALF = np.array([math.lgamma(n + 0.5) for n in range(_SMALL)])
_AT_ONE = np.array([math.lgamma(n + 1) for n in range(_SMALL)])


def _log_gamma(counts: np.ndarray, shift: float, table: np.ndarray) -> np.ndarray:
    """Log gamma of ``counts + shift``: a table for small counts, Stirling's series for others."""
    found = table[np.minimum(counts, _SMALL - 1)]
    large = np.flatnonzero(counts >= _SMALL)
    x = counts[large] + shift
    found[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return found


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    halves = _log_gamma(zeros, 0.5, _AT_HALF) + _log_gamma(ones, 0.5, _AT_HALF)
    return halves - math.log(math.pi) - _log_gamma(zeros + ones, 1, _AT_ONE)


class Node:
    """All decisions on one bit after contexts of one length: counts, own estimate, and its share in the mix."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int):
        prefix = keys >> np.uint64(8 - bit)
        new = np.append(True, prefix[1:] != prefix[:-1])
        self.first, self.of = np.flatnonzero(new), np.cumsum(new) - 1
        self.bit = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        self.total = np.add.reduceat(counts, self.first)
        self.ones = np.add.reduceat(counts * self.bit, self.first)
        self.one = (self.ones + 0.5) / (self.total + 1)
        self.evidence, self.share = log_estimate(self.total - self.ones, self.ones), np.ones(len(self.first))

    def weigh(self, below: np.ndarray) -> None:
        """Mix in what the longer contexts say, given the sum of their evidence."""
        own = self.evidence
        self.evidence = np.logaddexp(own, below) - _LOG2
        self.share = np.exp(own - _LOG2 - self.evidence)


class Mix:
    """Probability of each key's bit, gathered from the shortest context to the longest."""

    def __init__(self, size: int):
        self.sum, self.rest, self.last = np.zeros(size), np.ones(size), np.full(size, 0.5)

    def deepen(self, up: np.ndarray) -> None:
        self.sum, self.rest, self.last = self.sum[up], self.rest[up], self.last[up]

    def add(self, seen: np.ndarray, own: np.ndarray, share: np.ndarray) -> None:
        self.sum = np.where(seen, self.sum + self.rest * share * own, self.sum)
        self.rest = np.where(seen, self.rest * (1 - share), self.rest)
        self.last = np.where(seen, own, self.last)

    def chance(self) -> np.ndarray:
        return self.sum + self.rest * self.last


class ContextTree:
    """Weighted contexts of ``least`` bytes and more, from ascending steps and their training counts.

    ``least`` is 2 for subtrees whose shorter contexts reach beyond them.  The
    eight decisions of a byte do not depend on each other's nodes, so only one
    of them is held at a time.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, least: int = 2):
        self.tables, self.ups = [(keys, counts)], []
        for depth in range(DEPTH - 1, least - 1, -1):
            shorter = keys & np.uint64((1 << 8 * (depth + 1)) - 1)
            keys, up = np.unique(shorter, return_inverse=True)
            counts = np.bincount(up, counts, len(keys)).astype(np.int64)
            self.tables.append((keys, counts))
            self.ups.append(up)
        self.keys = keys  # of the shortest contexts

    def nodes(self, bit: int) -> list[Node]:
        """The nodes of one decision, those of the longest contexts first."""
        levels = [Node(*self.tables[0], bit)]
        for table, up in zip(self.tables[1:], self.ups):
            node, child = Node(*table, bit), levels[-1]
            node.weigh(np.bincount(node.of[up[child.first]], child.evidence, len(node.first)))
            levels.append(node)
        return levels

    def evidence(self) -> pd.DataFrame:
        """Counts and evidence for the decisions after one byte of context; ``name`` is that byte and the bits so far."""
        rows = []
        for bit in range(8):
            node = self.nodes(bit)[-1]
            names = decision_names(self.keys[node.first], bit)
            rows.append(pd.DataFrame({"name": names, "zeros": node.total - node.ones, "ones": node.ones, "evidence": node.evidence}))
        return pd.concat(rows).groupby("name", as_index=False).sum()

    def log10(self, above: ShortContexts) -> np.ndarray:
        """Log10 probability of the coded byte of each step."""
        points = 0.0
        for bit in range(8):
            levels = self.nodes(bit)
            mix = above.mix(decision_names(self.keys, bit), levels[-1].bit)
            for depth in range(len(levels) - 1, -1, -1):
                node = levels.pop()
                one = node.one[node.of]
                mix.add(node.total[node.of] > 0, np.where(node.bit, one, 1 - one), node.share[node.of])
                if depth:
                    mix.deepen(self.ups[depth - 1])
            points = points + np.log10(mix.chance())
        return points


def decision_names(keys: np.ndarray, bit: int) -> np.ndarray:
    """One byte of context, then the coded byte's first ``bit`` bits after a leading 1."""
    keys = keys.astype(np.int64) & 0xFFFF
    return keys >> 8 << 8 | 1 << bit | (keys & 255) >> (8 - bit)


class ShortContexts:
    """Contexts of one byte and of none: at most 256 x 255 decisions, whatever the corpus."""

    def __init__(self, rows: pd.DataFrame):
        name = rows["name"].to_numpy(np.int64)
        tables = [np.bincount(name, rows[c].to_numpy(float), 1 << 16) for c in ("zeros", "ones", "evidence")]
        self.levels = [self._weigh(*tables)]
        evidence = np.where(tables[0] + tables[1] > 0, self.levels[0][3], 0)
        root = [np.tile(t.reshape(256, 256).sum(axis=0), 256) for t in (*tables[:2], evidence)]
        self.levels.insert(0, self._weigh(*root))

    @staticmethod
    def _weigh(zeros, ones, below):
        own = log_estimate(zeros.astype(np.int64), ones.astype(np.int64))
        both = np.logaddexp(own, below) - _LOG2
        return zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), np.exp(own - _LOG2 - both), both

    def mix(self, names: np.ndarray, bits: np.ndarray) -> Mix:
        found = Mix(len(names))
        for seen, one, share, _ in self.levels:
            found.add(seen[names], np.where(bits, one[names], 1 - one[names]), share[names])
        return found


# --- the job ---------------------------------------------------------------------------------------------------------

def _deal(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Packed keys and counts for each shard, its keys still ascending."""
    order = np.argsort(shard, kind="stable")
    ends = np.flatnonzero(np.diff(shard[order])) + 1
    for own in np.split(order, ends):
        if len(own):
            yield int(shard[own[0]]), pack_keys(keys[own]), pack(counts[own])


def _hashes(words: Iterable[bytes], size: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, size)


_PIECES = (
    "block long, kind int, shard int, keys binary, counts binary, "
    "doc_ids array<long>, held_out array<boolean>, sizes array<long>, texts binary"
)


def _read_blocks(texts: DataFrame, block_bytes: int, shards: int) -> DataFrame:
    """Blocks of texts, and the steps and words that each holds with their training counts."""
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def rows_of(block: int, docs: list[tuple]) -> dict:
        own_texts = {held_out: [raw for _, held, raw in docs if held == held_out] for held_out in (False, True)}

        def counted():
            for held_out, own in own_texts.items():
                for _, _, found in steps_of(own):
                    steps, times = np.unique(found, return_counts=True)
                    yield steps, times * (not held_out)

        keys, counts = add_up_all(counted())
        subtree = keys >> np.uint64(8) & np.uint64(0xFFFF)
        shard = (subtree * np.uint64(2654435761) >> np.uint64(12)) % np.uint64(shards)
        rows = [(block, _STEPS, *dealt, None, None, None, None) for dealt in _deal(keys, counts, shard.astype(np.int64))]
        keys = counts = subtree = shard = None  # words need the room
        words = Counter()
        for held_out, own in own_texts.items():
            for raw in own:
                if held_out:
                    words.update(dict.fromkeys(raw.split(), 0))
                else:
                    words.update(raw.split())
            words[END] += 0 if held_out else len(own)
        keys, of = np.unique(_hashes(words, len(words)), return_inverse=True)
        counts = np.bincount(of, np.fromiter(words.values(), np.int64, len(words)), len(keys)).astype(np.int64)
        shard = ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
        rows += [(block, _WORDS, *dealt, None, None, None, None) for dealt in _deal(keys, counts, shard)]
        ids, held, raws = zip(*docs)
        joined = pa.compress(b"".join(raws), "zstd", asbytes=True)
        rows.append((block, _TEXTS, None, None, None, ids, held, list(map(len, raws)), joined))
        return dict(zip(names, zip(*rows)))

    def read(batches):
        block, docs, size = TaskContext.get().partitionId() << 32, [], 0
        for doc_id, held_out, text in _rows(batches, "doc_id", "held_out", "text"):
            raw = (text or "").encode().lower()
            docs.append((doc_id, held_out, raw))
            size += len(raw) + 64
            if size >= block_bytes:
                yield rows_of(block, docs)
                block, docs, size = block + 1, [], 0
        if docs:
            yield rows_of(block, docs)

    return map_batches(texts, read, _PIECES)


def _in_order(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Rows of equal first keys side by side in one task, to be read as a stream."""
    return rows.repartition(parts, *keys[:-1]).sortWithinPartitions(*keys)


def _rows(batches, *columns: str) -> Iterator[tuple]:
    """Rows one at a time: those of a batch are large."""
    for batch in batches:
        own = [batch.column(c) for c in columns]
        for at in range(batch.num_rows):
            yield tuple(c[at].as_py() for c in own)


def _merge_shards(pieces: DataFrame, parts: int) -> DataFrame:
    """One table for each shard of steps and words, with what the short contexts and the totals need of it."""

    def merge(batches):
        rows = _rows(batches, "kind", "shard", "keys", "counts")
        for (kind, shard), own in itertools.groupby(rows, key=lambda r: r[:2]):
            keys, counts = add_up_all((unpack_keys(k), unpack(c, "<i8")) for _, _, k, c in own)
            found = {"kind": [kind], "shard": [shard], "keys": [pack_keys(keys)], "counts": [pack(counts)]}
            found |= {"total": [int(counts.sum())], "distinct": [int((counts > 0).sum())]}
            above = ContextTree(keys, counts).evidence() if kind == _STEPS else pd.DataFrame(columns=["name", "zeros", "ones", "evidence"])
            yield found | {"above": [above.to_dict("records")]}

    return map_batches(
        _in_order(pieces.filter(F.col("kind") != _TEXTS).select("kind", "shard", "block", "keys", "counts"), parts, "kind", "shard", "block"),
        merge,
        "kind int, shard int, keys binary, counts binary, total long, distinct long, "
        "above array<struct<name: int, zeros: long, ones: long, evidence: double>>",
    )


def score_documents(documents: DataFrame, block_bytes: int = 1 << 25) -> DataFrame:
    """Scores of every row of ``documents``, learned from those outside the held-out seventh.

    Returns ``doc_id, held_out`` (CRC-32 of the id, modulo 7, is 2),
    ``n_tokens`` and ``n_known`` (words and the text's end; known: met in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies),
    ``score`` (log10 probability by the context trees) and ``bits_per_byte`` (of UTF-8, the end included).
    Words are told apart by 64-bit hashes.  Null texts count as empty: one end.
    Long texts are read whole, in slices that overlap.  Repeated rows count
    each; with no training text at all, every bit costs one bit; an empty
    table gives none.  Other columns are ignored.
    """
    held_out = id_remainder("doc_id", 7) == 2
    texts = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(max(size // (2 * block_bytes), 24), 1 << 16)
    pieces = stored(_read_blocks(texts, block_bytes, shards), "text-blocks")
    tables = stored(_merge_shards(pieces, shards), "corpus-counts")
    words = tables.filter(F.col("kind") == _WORDS)
    total, distinct = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct")]).first()
    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "evidence")]
    above = tables.select(F.inline("above")).groupBy("name").agg(*sums)
    short = documents.sparkSession.sparkContext.broadcast(ShortContexts(above.toPandas()))
    floor = math.log10(total + distinct + 1)

    def answer(batches):
        """The table of a shard comes first, then what each block asks of it."""
        keys = values = None
        for block, kind, wanted, counts in _rows(batches, "block", "kind", "keys", "counts"):
            if block < 0:
                keys, values = unpack_keys(wanted), unpack(counts, "<i8")
                if kind == _STEPS:  # half of a double's digits do for a score
                    values = ContextTree(keys, values).log10(short.value).astype(np.float32)
                values = values.astype(np.float64)
            else:
                found = values[np.searchsorted(keys, unpack_keys(wanted))]
                yield {"block": [block], "kind": [kind], "keys": [wanted], "values": [pack(found)]}

    no_counts = F.lit(None).cast("binary").alias("counts")
    asked = pieces.filter(F.col("kind") != _TEXTS).select("kind", "shard", "block", "keys", no_counts)
    known = tables.select("kind", "shard", F.lit(-1).cast("long").alias("block"), "keys", "counts")
    answers = map_batches(
        _in_order(known.union(asked), shards, "kind", "shard", "block"), answer, "block long, kind int, keys binary, values binary"
    )

    def score(batches):
        rows = _rows(batches, "block", "kind", "keys", "values", "doc_ids", "held_out", "sizes", "texts")
        for _, own in itertools.groupby(rows, key=lambda r: r[0]):
            tables: tuple[list, list] = ([], [])
            for _, kind, keys, values, ids, held, sizes, joined in own:  # the texts come last
                if kind != _TEXTS:
                    tables[kind].append((unpack_keys(keys), unpack(values, "<f8").astype(np.float32 if kind == _STEPS else float)))
                    continue
                yield _score_texts(ids, held, sizes, pa.decompress(joined, sum(sizes), "zstd", asbytes=True), *tables)

    def _score_texts(ids, held, sizes, joined, steps, words) -> dict:
        def texts():
            """One text after another: all of them side by side would double the block."""
            return (joined[end - size : end] for end, size in zip(itertools.accumulate(sizes), sizes))

        known = Lookup(steps)
        points = np.zeros(len(sizes))
        for numbers, starts, found in steps_of(texts()):
            np.add.at(points, numbers, np.add.reduceat(known.find(found), starts, dtype=float))
        known = found = None  # words need the room
        times = _WordCounts(dict(itertools.chain(*[zip(k.tolist(), v.tolist()) for k, v in words])))
        counts = [np.fromiter(map(times.__getitem__, [*r.split(), END]), float) for r in texts()]
        lengths = np.array(sizes) + 1
        return {
            "doc_id": ids, "held_out": held, "n_tokens": list(map(len, counts)), "train_tokens": [total] * len(sizes),
            "n_known": [int((c > 0).sum()) for c in counts], "score": points,
            "base_score": [float(np.log10(c + 1).sum() - floor * len(c)) for c in counts],
            "bits_per_byte": -points / math.log10(2) / lengths,
        }

    nothing = ["doc_ids", "held_out", "sizes", "texts"]
    whole = pieces.filter(F.col("kind") == _TEXTS).select("block", "kind", *nothing)
    return map_batches(
        _in_order(answers.unionByName(whole, allowMissingColumns=True), shards, "block", "kind"),
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double, bits_per_byte double",
    )


class _WordCounts(dict):
    """Training counts of words, hashed once each."""

    def __init__(self, counts: dict[int, float]):
        super().__init__()
        self.counts = counts

    def __missing__(self, word: bytes) -> float:
        self[word] = found = self.counts[xxhash.xxh3_64_intdigest(word)]
        return found


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(read_table(spark, root, DOCUMENTS))
