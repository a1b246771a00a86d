"""Byte-level byte-pair encoding and decoding with a two-tier lookup.

Most pieces of a text are tokens of the vocabulary as they stand: a minimal
perfect hash finds those in one step.  The others start as single bytes, linked
to their neighbours, and a heap names the next pair to merge.  Short pieces have
too few pairs for a heap to pay: their lowest pairs are found and merged side by
side, for many pieces at once.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import re
from array import array

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.packing import tokenizer_definition
from quarterbook.llm.shared import DOCUMENTS
from quarterbook.tables import read_table

# The split pattern published with the rank files, with white space as Unicode defines it.
_WHITE = r"\t-\r \x85\xa0  -     　"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_RUNS = re.compile(rf"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

_KEYS_PER_BUCKET = 3
_TRIES = 1 << 16
_PLACE_BITS = 36
_PLACES = (1 << _PLACE_BITS) - 1
# Stands for the rank of neighbours that don't merge; above all ranks.
_APART = 1 << 26
# Pieces of more bytes than this have a heap of their own.
_SHORT = 32


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: as many slots as keys, one key in each.

    Keys are dealt to small buckets, and every bucket, largest first, takes the
    first step size that leads its keys to free slots.  A bucket of one key
    names its slot itself.
    """

    def __init__(self, keys: list[bytes]):
        for seed in range(100):
            if self._place(keys, seed):
                self.step_list, self.key_list = self.steps.tolist(), self.key_at.tolist()
                return
        raise ValueError("keys are not distinct")

    def _hashes(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raw = b"".join([xxhash.xxh3_128_digest(k, self.seed) for k in keys])
        found = np.frombuffer(raw, "<u8").reshape(-1, 2)
        low = found[:, 1].astype(np.int64) & 0xFFFFFFFF
        return (found[:, 0] % self.buckets).astype(np.int64), (found[:, 1] >> 32).astype(np.int64), low | 1

    def _place(self, keys: list[bytes], seed: int) -> bool:
        self.seed, self.size = seed, len(keys)
        self.buckets = -(-len(keys) // _KEYS_PER_BUCKET) or 1
        bucket, start, step = self._hashes(keys)
        order = np.argsort(bucket, kind="stable")
        held = np.bincount(bucket, minlength=self.buckets)
        ends = np.cumsum(held)
        # Steps of 0 or more are walked from a key's start; -1 - slot names the slot of a lone key.
        self.steps = np.zeros(self.buckets, np.int64)
        self.key_at = np.full(self.size, -1, np.int64)
        free = np.ones(self.size, bool)
        for b in np.argsort(-held, kind="stable"):
            own = order[ends[b] - held[b] : ends[b]]
            if held[b] < 2:
                break
            for first in range(0, _TRIES, 64):
                slots = (start[own] + np.arange(first, first + 64)[:, None] * step[own]) % self.size
                fits = free[slots].all(axis=1)
                for row in np.flatnonzero(fits):
                    if len(set(slots[row].tolist())) == len(own):
                        break
                else:
                    continue
                self.steps[b], self.key_at[slots[row]], free[slots[row]] = first + row, own, False
                break
            else:
                return False
        lone = np.flatnonzero(held == 1)
        slots = np.flatnonzero(free)
        self.steps[lone], self.key_at[slots] = -1 - slots, order[ends[lone] - 1]
        return True

    def find_one(self, key: bytes) -> int:
        """As ``find``, for a single string of a table that isn't empty."""
        raw = xxhash.xxh3_128_digest(key, self.seed)
        high, low = int.from_bytes(raw[:8], "little"), int.from_bytes(raw[8:], "little")
        chosen = self.step_list[high % self.buckets]
        slot = -1 - chosen if chosen < 0 else ((low >> 32) + chosen * (low & 0xFFFFFFFF | 1)) % self.size
        return self.key_list[slot]

    def find(self, keys: list[bytes]) -> list[int]:
        """For each string the number of the only key that it can equal."""
        if not keys or not self.size:
            return [-1] * len(keys)
        bucket, start, step = self._hashes(keys)
        chosen = self.steps[bucket]
        return self.key_at[np.where(chosen < 0, -1 - chosen, (start + chosen * step) % self.size)].tolist()


class JoinedRanks(dict):
    """The rank of neighbours joined, -1 if they don't merge; each is looked up in the vocabulary once."""

    def __init__(self, vocabulary: ByteTokens):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, joined: bytes) -> int:
        if len(self) > self.vocabulary.remembered:
            self.clear()
        words, found = self.vocabulary, -1
        if len(joined) <= words.longest:
            key = words.table.find_one(joined)
            found = words.ids[key] if words.tokens[key] == joined else -1
        self[joined] = found
        return found


class ByteTokens:
    """Encodes and decodes with a file of token ranks: one base64 token and its rank a line.

    Ranks are the ids.  What the runs of earlier texts gave is remembered, up to
    about ``remembered`` runs at a time.
    """

    def __init__(self, ranks: str, remembered: int = 1_000_000):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.tokens = [base64.b64decode(t) for t, _ in pairs]
        self.ids = [int(r) for _, r in pairs]
        self.named = dict(zip(self.ids, self.tokens))
        self.longest = max(map(len, self.tokens), default=0)
        self.table = PerfectHash(self.tokens)
        self.pattern, self.remembered, self.known = regex.compile(SPLIT_PATTERN), remembered, {}
        self.ranks = JoinedRanks(self)
        self.pairs = np.array(self.lookup([bytes(p) for p in itertools.product(range(256), repeat=2)]))
        self.bytes = np.array(self.lookup([bytes([b]) for b in range(256)]))
        self._index_joins()

    def _index_joins(self) -> None:
        """List, in order, all pairs of tokens that make a token, and its rank."""
        rank_of = dict(zip(self.tokens, self.ids))
        joins = sorted(
            (rank_of[t[:cut]] << 32 | rank_of[t[cut:]], rank)
            for t, rank in rank_of.items()
            for cut in range(1, len(t))
            if t[:cut] in rank_of and t[cut:] in rank_of
        )
        self.join_keys, self.join_ranks = np.array([*joins, (1 << 62, _APART)], np.int64).T.copy()

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens joined, ``_APART`` if they don't merge."""
        keys = left << 32 | right
        at = np.searchsorted(self.join_keys, keys)
        return np.where(self.join_keys[at] == keys, self.join_ranks[at], _APART)

    def lookup(self, pieces: list[bytes]) -> list[int]:
        """The id of each piece that is a token as it stands, -1 for the others."""
        tokens, ids = self.tokens, self.ids
        return [ids[k] if k >= 0 and tokens[k] == p else -1 for p, k in zip(pieces, self.table.find(pieces))]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids, as bytes, of non-empty pieces that are no tokens themselves."""
        short = [p for p in pieces if len(p) <= _SHORT]
        long = [p for p in pieces if len(p) > _SHORT]
        found = dict(zip(short, self._merge_short(short))) | dict(zip(long, self._merge_long(long)))
        return [found[p] for p in pieces]

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge the leftmost pair of the lowest rank of every piece, again and again until none can."""
        found = [b""] * len(pieces)
        if not pieces:
            return found
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        size, number = np.array(list(map(len, pieces))), np.arange(len(pieces))
        end = np.cumsum(size)
        # The rank of each token joined with the next of its piece.
        rank = np.append(self.joined(token[:-1], token[1:]), _APART)
        rank[end - 1] = _APART
        while len(number):
            start = end - size
            lowest = np.minimum.reduceat(rank << _PLACE_BITS | np.arange(len(rank)), start)
            at, merged = lowest & _PLACES, lowest >> _PLACE_BITS
            going = merged < _APART
            stays = np.repeat(going, size)
            ids = token[~stays].astype("<u4").tobytes()
            stops = np.cumsum(size[~going] * 4).tolist()
            for n, a, b in zip(number[~going].tolist(), [0, *stops], stops):
                found[n] = ids[a:b]
            at, start, number, size = at[going], start[going], number[going], size[going] - 1
            token[at] = merged[going]
            stays[at + 1] = False
            # The token after the merged one takes its pair along, so only the merged one's pairs are new.
            token, rank, end = token[stays], rank[stays], np.cumsum(size)
            first = end - size
            at += first - start
            rank[at] = _APART
            left = np.concatenate([at[at > first] - 1, at[at < end - 1]])
            rank[left] = self.joined(token[left], token[left + 1])
        return found

    def _merge_long(self, pieces: list[bytes]) -> list[bytes]:
        """As ``_merge_short``, with a heap for each piece."""
        if not pieces:
            return []
        joined = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ends = np.cumsum(list(map(len, pieces)))
        starts = ends - list(map(len, pieces))
        place = np.arange(len(joined)) - np.repeat(starts, ends - starts)
        following = self.pairs[joined << 8 | np.append(joined[1:], 0)]
        following[ends - 1] = -1
        entries = np.where(following < 0, -1, following << _PLACE_BITS | place).tolist()
        return [self._merge(p, entries[a:b]) for p, a, b in zip(pieces, starts.tolist(), ends.tolist())]

    def _merge(self, piece: bytes, entry: list[int]) -> bytes:
        """Merge the leftmost pair of the lowest rank until none can.

        A heap entry is a pair's rank followed by its place; ``entry`` holds the
        one in force at each place, and -1 where no pair starts.
        """
        length, ranks, push, pop = len(piece), self.ranks, heapq.heappush, heapq.heappop
        end, before = list(range(1, length + 1)), list(range(-1, length - 1))
        heap = [e for e in entry if e >= 0]
        heapq.heapify(heap)
        while heap:
            lowest = pop(heap)
            at = lowest & _PLACES
            if entry[at] != lowest:
                continue
            middle = end[at]
            end[at] = stop = end[middle]
            entry[at] = entry[middle] = -1
            if stop < length:
                before[stop] = at
                rank = ranks[piece[at : end[stop]]]
                if rank >= 0:
                    entry[at] = new = rank << _PLACE_BITS | at
                    push(heap, new)
            if at:
                left = before[at]
                rank = ranks[piece[left:stop]]
                if rank >= 0:
                    entry[left] = new = rank << _PLACE_BITS | left
                    push(heap, new)
                else:
                    entry[left] = -1
        found, at = array("I"), 0
        while at < length:
            found.append(ranks[piece[at : end[at]]])
            at = end[at]
        return found.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Every run of other characters starts a new piece at the white space
        before it, so runs are split into pieces and encoded once each.
        """
        split = [_RUNS.findall(t) for t in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        known = self.known
        ready = [list(map(known.get, runs)) for runs in split]
        new = list({r for runs, ids in zip(split, ready) for r, i in zip(runs, ids) if i is None})
        pieces = [[p.encode() for p in self.pattern.findall(r)] for r in new]
        distinct = list({p for own in pieces for p in own})
        found = {p: i.to_bytes(4, "little") for p, i in zip(distinct, self.lookup(distinct)) if i >= 0}
        missed = [p for p in distinct if p not in found]
        found.update(zip(missed, self.merge(missed)))
        known.update((r, found[own[0]] if len(own) == 1 else b"".join([found[p] for p in own])) for r, own in zip(new, pieces))
        return [b"".join([known[r] if i is None else i for r, i in zip(runs, ids)]) for runs, ids in zip(split, ready)]

    def decode(self, ids: bytes) -> bytes:
        named = self.named
        return b"".join([named[i] for i in np.frombuffer(ids, "<u4").tolist()])


def token_columns(spark: SparkSession, ranks: str, together: int = 200):
    """``encode(text)`` and ``decode(ids)`` as functions of columns.

    Ids are binary: little-endian unsigned 32-bit integers; ``decode`` gives the
    text's bytes in UTF-8.  ``ranks`` is the text of a rank file; it and its hash
    table are all that is broadcast.  Texts of any length are encoded whole,
    ``together`` at a time; a null text counts as empty.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ByteTokens(ranks))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        plain, found = [t if isinstance(t, str) else "" for t in texts], []
        for at in range(0, len(plain), together):
            found += shared.value.encode(plain[at : at + together])
        return pd.Series(found, dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(i) for i in ids], dtype=object)

    return encode, decode


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``doc_id, text``; other columns are ignored.

    Repeated rows give repeated results, and an empty table gives none.
    """
    encode, decode = token_columns(documents.sparkSession, ranks)
    encoded = documents.select("doc_id", encode(F.col("text").cast("string")).alias("ids"))
    return encoded.withColumn("decoded", decode("ids"))


def _digest(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def encode_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from them."""
    encoded = encode_texts(read_table(spark, root, DOCUMENTS), tokenizer_definition("byte_bpe_multi_50k.tiktoken"))
    count = (F.length("ids") / 4).cast("long")
    return encoded.select("doc_id", count.alias("n_tokens"), _digest("ids").alias("ids_sha256"), _digest("decoded").alias("decoded_sha256"))
