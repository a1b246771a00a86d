"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The tree's root always names the leftmost pair of the lowest rank.  Merging it
changes three leaves, which are updated along their paths to the root, until
no pair can merge.  All distinct words of a batch run through their trees at
the same time, as rows of arrays.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import unicodedata

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.packing import _BYTE_NAMES, tokenizer_definition
from quarterbook.llm.shared import DOCUMENTS
from quarterbook.tables import read_table

_NEVER = np.iinfo(np.int64).max
# Unicode white space, which is what the vocabulary's own pattern means by it.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_CHUNKS = re.compile(rf"[^{_SPACE}]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


class BytePairEncoder:
    """Encodes with a ``tokenizers`` file of a lower-casing vocabulary that marks word ends.

    ``encode`` gives for each text the ids and the tokens, each as one text
    joined by spaces, and the number of tokens.  The file names no decoder, so
    the joined tokens are also what decoding the ids gives.
    """

    def __init__(self, definition: str, remembered: int = 500_000):
        described = json.loads(definition)
        model = described["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.tokens = {i: t for t, i in [*vocabulary.items(), *special.items()]}
        self.known = {t: (str(i), t, 1) for t, i in special.items()}
        self.remembered = remembered
        letters = [chr(_BYTE_NAMES.get(b, b)) for b in range(256)]
        self.inside = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + suffix] for c in letters])
        self.base = max(self.tokens) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs] + [_NEVER])
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] + [0])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; ``_NEVER`` for those that don't merge."""
        keys = left * self.base + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NEVER)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each non-empty word."""
        found: list = [None] * len(words)
        widths = [1 << (len(w) - 1).bit_length() for w in words]
        for width in set(widths):
            own = [i for i, w in enumerate(widths) if w == width]
            step = max(1, (1 << 20) // width)
            for at in range(0, len(own), step):
                some = own[at : at + step]
                for i, ids in zip(some, self._merge([words[i] for i in some], width)):
                    found[i] = ids
        return found

    def _merge(self, words: list[bytes], width: int) -> list[list[int]]:
        n, lengths = len(words), np.fromiter(map(len, words), np.int64)
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(n, width)
        symbols = self.inside[raw]
        rows = np.arange(n)
        symbols[rows, lengths - 1] = self.last[raw[rows, lengths - 1]]
        place = np.arange(width)
        alive = place < lengths[:, None]
        # One cell more on each side takes the neighbours of the outermost symbols.
        after = np.tile(np.append(place + 1, width), (n, 1))
        before = np.tile(np.append(place - 1, width - 1), (n, 1))
        after[rows, lengths - 1] = width
        tree = np.full((n, 2 * width), _NEVER)
        if width > 1:
            ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
            usable = alive[:, 1:] & (ranks != _NEVER)
            tree[:, width:-1][usable] = (ranks * width + place[:-1])[usable]
        size = width // 2
        while size:
            below = tree[:, 2 * size : 4 * size]
            tree[:, size : 2 * size] = np.minimum(below[:, ::2], below[:, 1::2])
            size //= 2
        root = min(1, 2 * width - 1)
        going = np.flatnonzero(tree[:, root] != _NEVER)
        while len(going):
            rank, at = np.divmod(tree[going, root], width)
            gone = after[going, at]
            following = after[going, gone]
            symbols[going, at] = self.merged[rank]
            alive[going, gone] = False
            after[going, at] = following
            before[going, following] = at
            previous = before[going, at]
            self._set_leaf(tree, symbols, going, gone, np.full(len(going), width), width)
            self._set_leaf(tree, symbols, going, at, following, width)
            inner = previous >= 0
            self._set_leaf(tree, symbols, going[inner], previous[inner], at[inner], width)
            for changed, of in ((gone, going), (at, going), (previous[inner], going[inner])):
                node = (changed + width) >> 1
                while len(node) and node[0]:
                    tree[of, node] = np.minimum(tree[of, 2 * node], tree[of, 2 * node + 1])
                    node = node >> 1
            going = going[tree[going, root] != _NEVER]
        ids = symbols[alive].tolist()
        ends = np.cumsum(alive.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _set_leaf(self, tree, symbols, rows, at, following, width) -> None:
        """Set the leaves of symbols ``at`` to the rank of the pair with the symbol ``following``."""
        paired = following < width
        ranks = self._rank(symbols[rows, at], symbols[rows, np.minimum(following, width - 1)])
        tree[rows, at + width] = np.where(paired & (ranks != _NEVER), np.minimum(ranks, len(self.merged)) * width + at, _NEVER)

    def _learn(self, chunks: list[str]) -> None:
        """Remember ids and tokens of runs without white space."""
        split = []
        for chunk in chunks:
            small = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            split.append([p.encode() for p in _PIECES.findall(small)])
        distinct = list({p for pieces in split for p in pieces})
        names = {}
        for piece, ids in zip(distinct, self.merge(distinct)):
            names[piece] = " ".join(map(str, ids)), " ".join([self.tokens[i] for i in ids]), len(ids)
        for chunk, pieces in zip(chunks, split):
            if len(pieces) == 1:
                self.known[chunk] = names[pieces[0]]
            else:
                parts = [names[p] for p in pieces]
                self.known[chunk] = " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts]), sum(p[2] for p in parts)

    def _split(self, text: str) -> list[str]:
        if self.special and "<|" in text:
            return [c for k, part in enumerate(self.special.split(text)) for c in ([part] if k % 2 else _CHUNKS.findall(part))]
        return _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str], together: int = 200) -> list[tuple[str, str, int]]:
        result = []
        for at in range(0, len(texts), together):
            split = [self._split(t) for t in texts[at : at + together]]
            if len(self.known) > self.remembered:
                self.known = {t: v for t, v in self.known.items() if self.special and self.special.fullmatch(t)}
            known = self.known
            new = list({c for chunks in split for c in chunks if c not in known})
            if new:
                self._learn(new)
            for chunks in split:
                parts = [known[c] for c in chunks]
                ids, tokens, counts = zip(*parts) if parts else ((), (), ())
                result.append((" ".join(ids), " ".join(tokens), sum(counts)))
        return result


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> BytePairEncoder:
    """One encoder for all tasks of a Python worker, which then share what it remembers."""
    return BytePairEncoder(definition)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``documents``.

    The hashes are those of the decimal ids joined by spaces and of the text
    that decoding them gives.  A null text counts as empty, and so does white
    space alone; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
            for ids, decoded, n in _encoder(shared.value).encode([t if isinstance(t, str) else "" for t in texts])
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", encoded(F.col("text").cast("string")).alias("e")).select("doc_id", "e.*")


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document."""
    return encode_documents(read_table(spark, root, DOCUMENTS), tokenizer_definition("word_bpe_49k.json"))
