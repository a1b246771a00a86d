"""Best-fit packing of tokenised documents into training sequences.

Documents become token ids followed by a separator and are packed whole into
sequences of a fixed length; only longer ones are cut.  Packing is
hierarchical: groups of pieces are packed best-fit on their own, bins that are
nearly full are final, and the underfull bins go on as items of the next,
smaller round, until they fit one group or stop combining.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.shared import DOCUMENTS, map_batches, stored
from quarterbook.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Byte-level BPE splits text before merging.  For the characters below, these
# classes equal the Unicode letters, numbers and white space of its pattern.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼½¾"
_UNUSUAL = re.compile(rf"[^\t-\r -~{_LETTER}{_NUMBER}¡-©«-±´¶-¸»¿×÷]")
_WORD = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+"
)
_WIDE_GAP = re.compile(r"\s\s")


def _byte_names() -> dict[int, int]:
    """The printable character by which byte-level vocabularies name each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


_BYTE_NAMES = _byte_names()


class TokenIds:
    """Ids of whole texts as little-endian 32-bit bytes, by a ``tokenizers`` byte-level BPE file.

    Merges never cross the pattern's words, so the library merges each distinct
    word once and its ids are remembered, for up to ``remembered`` words.
    Texts with characters outside the Latin blocks, or with a special token's
    string, are encoded whole.
    """

    def __init__(self, definition: str, remembered: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merge = self.tokenizer.model.tokenize
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _learn(self, chunk: str) -> bytes:
        words = _WORD.findall(chunk)
        if len(words) == 1:
            ids = [t.id for t in self.merge(chunk.encode().decode("latin-1").translate(_BYTE_NAMES))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = b"".join([self.known.get(w) or self._learn(w) for w in words])
        self.known[chunk] = found
        return found

    def __call__(self, text: str) -> bytes:
        if _UNUSUAL.search(text) or any(s in text for s in self.special):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if _WIDE_GAP.search(text):
            parts = _WORD.findall(text)
        else:  # a space always opens the word after it
            parts = text.replace(" ", "\0 ").split("\0")
            if not parts[0]:
                del parts[0]
        if len(self.known) > self.remembered:
            self.known.clear()
        get, learn = self.known.get, self._learn
        return b"".join([get(p) or learn(p) for p in parts])


@functools.lru_cache(maxsize=1)
def _token_ids(definition: str) -> TokenIds:
    """One encoder for all tasks of a Python worker, which then share what it remembers."""
    return TokenIds(definition)


def tokenized_pieces(
    documents: DataFrame, definition: str, length: int = 2048, separator: int = 0, apart: str | None = None
) -> DataFrame:
    """One row per piece of each document: its place in the document's ids and their CRC-32.

    The text column ``apart``, if named, comes with each piece.

    A null text counts as empty and gives the separator alone.  A document of
    more than ``length`` ids is cut into full pieces, the first one shorter
    where the ids don't divide evenly.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(definition)
    end = np.asarray([separator], dtype="<u4").tobytes()
    more = [apart] if apart else []

    def work(batches):
        encode = _token_ids(tokenizer_json.value)
        for batch in batches:
            rows = []
            for doc_id, text, *kept in zip(*[c.to_pylist() for c in batch.columns]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cut = total % length or min(total, length)
                bounds = [0, *range(cut, total + 1, length)]
                rows += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), *kept)
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            names = ("doc_id", "piece", "start", "length", "ids_crc32", *more)
            yield dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, [])

    read = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(c).cast("string") for c in more])
    return map_batches(read, work, ", ".join([PIECES, *[f"`{c}` string" for c in more]]))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each item and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []  # sizes of room for which a bin is open, ascending
    opened = 0
    for item, size in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        left = room - size
        if left:
            if left not in open_bins:
                open_bins[left] = []
                insort(rooms, left)
            open_bins[left].append(chosen)
    return bins, offsets


def pack(
    items: DataFrame,
    capacity: int = 2048,
    nearly_full: int = 2040,
    group_rows: int = 100_000,
    fan_in: int = 8,
    apart: str | None = None,
) -> DataFrame:
    """Pack rows of ``item`` (unique long) and ``length`` (1 to ``capacity``) into bins.

    Returns ``item, sequence_id, offset``.  Each round packs groups of about
    ``group_rows`` items; bins filled to ``nearly_full`` are final and the rest
    are items of the next round, which has ``fan_in`` times fewer groups, but
    never larger ones.  Rounds end with a single group, or when a round no
    longer combines anything to speak of (as when every item exceeds half).
    Items that differ in the text column ``apart``, if named, share no bin.
    """
    ship_package(items.sparkSession)
    more = [apart] if apart else []

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item")
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths).astype(np.int64)
        names = np.full(len(filled), np.iinfo(np.int64).max)
        np.minimum.at(names, bins, group["item"].to_numpy())
        return pd.DataFrame(
            {"item": group["item"].to_numpy(), "bin": names[bins], "place": offsets, "filled": filled[bins]}
            | {c: group[c].to_numpy() for c in more}
        )

    placed = None
    remaining, rows = items.select("item", "length", *more), items.count()
    groups = -(-rows // group_rows)
    while True:
        packed = stored(
            remaining.groupBy(*more, F.pmod(F.xxhash64("item"), F.lit(max(groups, 1))).alias("group_no"))
            .applyInPandas(fill, ", ".join(["item long, bin long, place long, filled long", *[f"`{c}` string" for c in more]])),
            "packing-round",
        )
        step = packed.select("item", "bin", "place")
        if placed is None:
            placed = step.select("item", F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
        else:
            moved = step.select(F.col("item").alias("old"), "bin", "place")
            placed = placed.join(moved, F.col("sequence_id") == F.col("old"), "left").select(
                placed["item"],
                F.coalesce("bin", "sequence_id").alias("sequence_id"),
                (F.col("offset") + F.coalesce("place", F.lit(0))).alias("offset"),
            )
        remaining = (
            packed.filter((F.col("item") == F.col("bin")) & (F.col("filled") < nearly_full))
            .select("item", F.col("filled").alias("length"), *more)
        )
        left = remaining.count()
        if groups <= 1 or left == 0 or left > 0.98 * rows:
            return placed
        groups, rows = max(-(-groups // fan_in), -(-left // group_rows)), left


def pack_documents(documents: DataFrame, definition: str, length: int = 2048, apart: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Null texts are empty documents (a separator only),
    repeated rows are packed each on their own, null ids are kept, other
    columns are ignored, and no documents give no rows.  Documents that differ
    in the column ``apart``, if named, share no sequence.
    """
    pieces = stored(
        tokenized_pieces(documents, definition, length, apart=apart).withColumn("item", F.monotonically_increasing_id()),
        "token-pieces",
    )
    return (
        pieces.join(pack(pieces, length, apart=apart), "item")
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole documents table into 2048-token sequences."""
    return pack_documents(read_table(spark, root, DOCUMENTS), tokenizer_definition("byte_bpe_50k.json"))
