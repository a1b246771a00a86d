"""Byte-level tokens, clustering and lexical search on small made-up rows, against libraries and brute force."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarterbook.llm import byte_tokens, centroids, lexical_search
from quarterbook.llm.packing import tokenizer_definition

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = "river stone cloud paper green seven quiet market window garden simple yellow planet silver copper".split()
# Made up: every kind of white space, a run without spaces, marks, emoji and text that looks like a special token.
ODD = [
    None, "", " ", " \n\n\t x", "a", "a", "\x1c\x1d\x85  　z", "x" * 20_000, "ab" * 9_000 + "é",
    "漢字かな交じり文 " * 50, "don't we'll I'M 12,345.67  --  ½²", "é́ 👩‍👩‍👧 <|endoftext|>",
]


def prose(seed, words=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "qzx"]) for _ in range(words))


def documents(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    # Made up: columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit("x"), "terms": F.lit(1), "score": F.lit(2)})


def test_perfect_hash_gives_each_key_its_own_slot():
    rng = random.Random(1)
    for size in (0, 1, 2, 5, 999, 5_000):
        keys = list({rng.randbytes(rng.randrange(1, 9)) for _ in range(size)})
        table = byte_tokens.PerfectHash(keys)
        assert table.find(keys) == list(range(len(keys))) == [table.find_one(k) for k in keys]
        assert sorted(table.key_at.tolist()) == list(range(len(keys)))
        assert all(0 <= k < len(keys) for k in table.find([b"other", b""])) or not keys


def test_byte_tokens_equal_the_library_and_round_trip(spark):
    ranks = tokenizer_definition("byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(t): int(r) for t, r in map(str.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    texts = [*ODD, *[prose(i) for i in range(30)]]
    rows = byte_tokens.encode_texts(documents(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text
    assert byte_tokens.encode_texts(documents(spark, []), ranks).count() == 0


def test_short_pieces_merge_side_by_side_as_on_heaps():
    vocabulary = byte_tokens.ByteTokens(tokenizer_definition("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(4)
    # Made up: words run together, repeated letters, and bytes that are no text.
    pieces = [rng.choice(WORDS).encode()[:9] + rng.choice(WORDS).encode() for _ in range(300)]
    pieces += [b"a" * n for n in range(1, 33)] + [rng.randbytes(rng.randrange(1, 33)) for _ in range(300)]
    assert vocabulary._merge_short(pieces) == vocabulary._merge_long(pieces)
    mixed = [b"ab" * 40, *pieces[:3], b"x" * 33, pieces[0]]
    assert vocabulary.merge(mixed) == vocabulary._merge_long(mixed)
    assert vocabulary.merge([]) == []


def plain_clusters(points, seeds, rounds):
    """Compare every vector with every centroid, in Python integers where it matters."""
    middle = points[seeds].copy()
    for number in range(rounds + 1):
        far = ((points[:, None, :] - middle) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        if number < rounds:
            for c in set(own.tolist()):
                held = points[own == c]
                middle[c] = [int(s) // len(held) for s in held.sum(axis=0)]
    return own, far.min(axis=1), middle


@pytest.mark.parametrize("kind", ["spread", "clumped", "tied"])
def test_clusters_equal_brute_force(spark, kind):
    rng = np.random.default_rng(3)
    n, size = 700, 6
    vectors = rng.normal(size=(n, size))
    if kind == "clumped":
        vectors = rng.normal(size=(9, size))[rng.integers(9, size=n)] + 0.05 * vectors
    if kind == "tied":
        vectors = np.round(vectors) / 4
    # Made up: vectors without use, which are left out, and repeated ones.
    useless = [(9001, None), (9002, [1.0] * (size - 1)), (9003, [None] * size), (9004, [math.nan] * size), (9005, [math.inf] * size)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + useless
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"cluster": F.lit("x"), "point": F.lit(1)})
    points = np.floor(vectors * 256).astype(np.int64)
    seeds = sorted(range(n), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    own, far, middle = plain_clusters(points, seeds, 4)
    found = centroids.cluster_vectors(table.repartition(5), 12, 4, dimension=size).orderBy("vec_id").collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == list(zip(range(n), own.tolist(), far.tolist()))
    for row in found:
        assert row.inertia == far.sum() and row.cluster_inertia == far[own == row.cluster].sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[row.cluster].tolist())).encode()).hexdigest()


def test_clusters_of_few_or_huge_or_no_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert centroids.cluster_vectors(spark.createDataFrame([], kind), 3, 2, dimension=2).count() == 0
    # Made up: a repeated id, a null id and components beyond the largest kept.
    few = spark.createDataFrame([(1, [1e30, 0.0]), (1, [1e30, 0.0]), (None, [-1e30, 1.0])], kind)
    rows = centroids.cluster_vectors(few, 5, 2, dimension=2).collect()
    assert len(rows) == 3 and all(r.distance == 0 for r in rows)


def plain_search(texts, query, k):
    """Score every document for the query, with the same integer formula."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held = {i: Counter(pattern.findall((t or "").translate(lower))) for i, t in enumerate(texts)}
    held = {i: c for i, c in held.items() if c}
    total = sum(c.total() for c in held.values())
    scores = []
    for i, counts in held.items():
        m = 10 + (90 * counts.total() * len(held)) // total
        score = 0
        for term in set(pattern.findall((query or "").translate(lower))):
            holding = sum(term in c for c in held.values())
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding + 1)))
            score += weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 8 * m))
        scores += [(-score, i)] if score else []
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("block_bytes", [16 << 20, 200])
def test_search_equals_brute_force(spark, block_bytes):
    texts = [*ODD, *[prose(i, 3 + i % 50) for i in range(400)], *[prose(7)] * 15, "ÉTÉ Été été"]
    queries = [prose(7, 6), "River, STONE; qzx", "été", "", None, "nothing-like-this", "a x", prose(11, 60)]
    asked = spark.createDataFrame([*enumerate(queries), (1, queries[1]), (None, "river")], "item_id long, text string")
    table = documents(spark, texts).unionByName(spark.createDataFrame([(None, "")], "doc_id long, text string"), True)
    found = {}
    for row in lexical_search.search(table.repartition(3), asked, k=10, block_bytes=block_bytes).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row.rank, row.doc_id, row.score))
    for i, query in [*enumerate(queries), (None, "river")]:
        want = plain_search(texts, query, 10)
        assert found.get(i, []) == [(n, d, s) for n, (d, s) in enumerate(want, 1)]


def test_search_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.search(none, asked).count() == 0
    assert lexical_search.search(documents(spark, ["river"]), asked.limit(0)).count() == 0
