"""Training-data operators on small made-up rows, against brute force, exact round trips or held-out rows."""

import functools
import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.llm import (
    bpe, chat, components, context_trees, embedding_links, language, neighbours, packing, personal_data, simhash, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud paper green seven quiet market window garden simple yellow planet silver copper".split()


def prose(seed, words=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(words))


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", None, None) for i, t in enumerate(texts)]
    # Made up: a null id, and columns whose names operators use themselves.
    rows += [(None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, DOCS).withColumns({"row": F.lit(1), "score": F.lit("x"), "fingerprint": F.lit(2)})


ODD = [None, "", "  \n ", "a", "a", "çé 漢字 \x1c x", "x" * 30_000, "12:30 @ + <|endoftext|> 1.2"]


def union_find(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(300, 340)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = union_find(341, links)
    assert found == {n: want[n] for a, b in links if a != b for n in (a, b)}


def test_packing_covers_every_id_without_gaps(spark):
    definition = packing.tokenizer_definition("byte_bpe_50k.json")
    texts = [*ODD, *[prose(i, 5 + 31 * i) for i in range(60)]]
    rows = packing.pack_documents(documents(spark, texts), definition, length=512).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in b) <= 512 and [a for a, _ in sorted(b)] == [0, *np.cumsum([n for _, n in sorted(b)])[:-1]] for b in bins.values())
    assert len(bins) <= 1.05 * sum(r.length for r in rows) / 512 + 1


def test_packing_in_several_rounds(spark):
    rng = random.Random(1)
    items = spark.createDataFrame([(i, rng.randint(1, 60)) for i in range(3000)], "item long, length long")
    rows = packing.pack(items, capacity=100, nearly_full=99, group_rows=200).join(items, "item").collect()
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert len(rows) == 3000 and max(filled.values()) <= 100 and len(filled) <= 1.03 * sum(r.length for r in rows) / 100


@pytest.mark.parametrize("radius", [3, 4])
def test_near_duplicates_match_brute_force(spark, radius):
    texts = [*ODD, *[prose(i % 12, 120) + " tail" * (i // 12) for i in range(48)]]
    df = documents(spark, texts)
    rows = simhash.near_duplicates(df, radius=radius).filter("doc_id is not null").collect()
    bits = [simhash.simhash(t) & (1 << 64) - 1 for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= radius]
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(union_find(len(texts), links)))
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == dict(enumerate(bits))
    kept = simhash.drop_near_duplicates(df.union(df), radius=radius)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(union_find(len(texts), links)) and kept.count() <= len(texts)


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = [*(base + 0), *(base[:20] + rng.normal(0, 0.08, (20, 16))), *[base[0] + rng.normal(0, 0.02, 16) for _ in range(30)], base[1], base[1]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 16), (502, [1.0, None] * 8), (503, [float("nan")] * 16), (504, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    roots = union_find(len(vectors), list(zip(*np.nonzero(near))))
    for block in (2000, 10):  # small blocks split crowded filters
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.embedding_links(df, block=block).collect()}
        assert found == {i: (int(near[i].sum()), r, r == i) for i, r in enumerate(roots)} | {i: (0, i, True) for i, _ in odd}


def test_embedding_links_of_zero_padded_vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 16))
    vectors = np.vstack([base, base + rng.normal(0, 0.2, base.shape)])
    rows = [(i, [float(x) for x in v] + [0.0] * 16) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert near.sum() > 200 and {r.vec_id: r.n_links for r in embedding_links.embedding_links(df).collect()} == dict(enumerate(near))


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 24))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 24)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert all(abs(s - scores[v]) < 1e-12 for _, v, s in own) and [k for k, _, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v, _ in own} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 50))


def test_neighbours_in_a_crowded_bucket(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(900, 24))
    vectors[::3] = vectors[0] + rng.normal(0, 1e-3, (300, 24))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 30 == 0, shard_rows=50, shard_queries=7).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 900, 30):
        scores = unit @ unit[q]
        scores[q] = -2
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == np.argsort(-scores)[:5].tolist()
    # However many rows share a place, a task gets a bounded number of them and of the queries.
    index, queries = neighbours.split_places(*[spark.range(n).selectExpr("0 as place", "id as row") for n in (6000, 900)], 500, 100)
    for table, most in ((index, 500), (queries, 100)):
        sizes = [r["count"] for r in table.groupBy("place", "part", "share").count().collect()]
        assert len(sizes) == 12 * 9 and max(sizes) < 1.5 * most


def test_neighbours_on_the_far_side(spark):
    rng = np.random.default_rng(10)
    one = rng.normal(size=24)
    vectors = [one, *(rng.normal(0, 0.01, (7, 24)) - one)]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for n, wanted in ((8, 5), (3, 2)):
        found = neighbours.nearest(df.filter(F.col("vec_id") < n), F.lit(True)).collect()
        assert sorted((r.query_id, r.rank) for r in found) == [(q, k + 1) for q in range(n) for k in range(wanted)]


def test_bpe_equals_the_tokenizer_library():
    definition = packing.tokenizer_definition("word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    texts = [t or "" for t in ODD] + ["ΑΣ Don't STOP 2x<|startoftext|>y", "aaaa" * 50, *map(prose, range(20))]
    for text, (ids, decoded, n) in zip(texts, bpe.BytePairEncoder(definition).encode(texts)):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == " ".join(map(str, want)) and n == len(want) and decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_language_on_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}  # made-up languages that share some letters
    rng, texts, langs = random.Random(2), [], []
    for i in range(240):
        lang = sorted(letters)[i % 3]
        texts.append(" ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12)))
        langs.append(lang)
    rows = {r.doc_id: r for r in language.identify_languages(documents(spark, texts + ODD[:3] + ["123"], langs + [None] * 4)).collect()}
    held = [i for i in range(240) if rows[i].held_out]
    assert held and sum(rows[i].lang_pred == langs[i] for i in held) >= 0.95 * len(held)
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0) for i in range(240, 244))
    assert language.identify_languages(documents(spark, texts[:5], [None] * 5)).filter("lang_pred <> 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark):
    texts = [prose(i) + (" grumf" if i % 5 == 0 else "") + (" snarlok" if i % 10 == 0 else "") for i in range(600)]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(spark, texts), labels).filter("held_out and doc_id is not null").collect()
    assert len(rows) > 50 and all(r.predicted == int(r.doc_id % 5 == 0) for r in rows)
    one_class = toxicity.score_toxicity(documents(spark, ODD), labels.filter("toxic = 0"))
    assert one_class.filter("predicted = 1").count() == 0


def test_personal_data(spark):
    rng = random.Random(7)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"  # invented numbers
    texts = [f"{prose(i, 6)} {phone()} {prose(i + 1, 6)} user{i}@mail.example.com {prose(i, 3)} 10.0.{i % 256}.7" for i in range(200)]
    model = personal_data.fit_tagger(texts)
    fresh = [f"{prose(900 + i, 4)} {phone()[3:]} {prose(i, 5)}" for i in range(100)]
    spans = personal_data.personal_spans(fresh, model)  # the model adds what no pattern finds
    assert all(base == [] for base, _ in spans) and sum([k for _, k, _ in found] == [3] for _, found in spans) >= 95
    df = documents(spark, [*texts, *ODD])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert all((rows[i].n_email, rows[i].n_ip, rows[i].n_phone) == (1, 1, 1) for i in range(200)) and rows[200].spans == ""
    masked = personal_data.mask_personal_data(df)
    assert masked.columns == df.columns and masked.filter("text like '%example.com%'").count() == 0


def test_context_trees_give_probabilities_and_counts(spark):
    texts = [prose(i, 60) for i in range(80)] + ODD
    rows = {r.doc_id: r for r in context_trees.score_documents(documents(spark, texts)).collect()}
    words = {i: (t or "").encode().lower().split() + [b"\r"] for i, t in enumerate(texts)} | {None: [b"no", b"id", b"here", b"\r"]}
    counts = Counter(w for i, own in words.items() if zlib.crc32(("" if i is None else str(i)).encode()) % 7 != 2 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_known == sum(counts[w] > 0 for w in own)
        assert rows[i].train_tokens == total and rows[i].score < 0
    assert context_trees.score_documents(documents(spark, texts).limit(0)).count() == 0


def tree_score(training, text):
    """Log10 probability of ``text`` by a context tree built node by node."""
    depth, counts = context_trees.DEPTH, Counter()

    def decisions(raw):
        whole = b"\n" * depth + raw + b"\r"
        for at in range(depth, len(whole)):
            for k in range(8):
                yield whole[at - depth : at], (k, whole[at] >> (8 - k)), whole[at] >> (7 - k) & 1

    for raw in training:
        for context, node, bit in decisions(raw):
            counts.update((context[depth - d :], node, bit) for d in range(depth + 1))
    children = defaultdict(set)
    for context, node, _ in counts:
        if context:
            children[context[1:], node].add(context)

    @functools.cache
    def weigh(context, node):
        zeros, ones = counts[context, node, 0], counts[context, node, 1]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        if len(context) == depth:
            return own, 1.0
        both = np.logaddexp(own, sum(weigh(c, node)[0] for c in children[context, node])) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    def chance(whole, node, bit, d=0):
        context = whole[depth - d :]
        seen = counts[context, node, 0] + counts[context, node, 1]
        if not seen:
            return None
        own, deeper = (counts[context, node, bit] + 0.5) / (seen + 1), chance(whole, node, bit, d + 1) if d < depth else None
        share = weigh(context, node)[1]
        return own if deeper is None else share * own + (1 - share) * deeper

    return sum(math.log10(chance(*x) or 0.5) for x in decisions(text))


def test_tables_are_added_up_in_little_memory():
    keys = np.arange(2_000_000, dtype=np.uint64)
    tables = [(keys[::2], np.ones(1_000_000, np.int64)), (keys, np.full(2_000_000, 2)), (keys[:0], np.zeros(0, np.int64))]
    tracemalloc.start()
    try:
        found, counts = context_trees.add_up(tables)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == keys).all() and (counts == np.where(keys % 2 == 0, 3, 2)).all()
    assert peak < 90e6  # the sum takes 32 MB, and its parts as much again


def test_context_trees_are_weighed_in_little_memory():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 56, 100_000, dtype=np.uint64))
    tracemalloc.start()
    try:
        tree = context_trees.ContextTree(keys, np.ones(len(keys), np.int64))
        points = tree.log10(context_trees.ShortContexts(tree.evidence()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(points) == len(keys) and (points < 0).all()
    assert peak < 1500 * len(keys)  # all eight decisions of a byte at once take twice as much


def test_context_trees_equal_a_tree_built_node_by_node(spark, monkeypatch):
    monkeypatch.setattr(context_trees, "_SLICE", 100)  # here only; texts on the workers are shorter than a slice
    texts = ["The river runs", "the stone, the river", "", None, "rivers \u00e9t\u00e9 \x00", "stone stone", "a river of stones", "the river runs"]
    raw = [(t or "").encode().lower() for t in texts]
    training = [r for i, r in enumerate(raw) if zlib.crc32(str(i).encode()) % 7 != 2] + [b"no id here"]
    expected = {i: tree_score(training, r) for i, r in enumerate(raw)} | {None: tree_score(training, b"no id here")}
    for block_bytes in (50, 1 << 24):  # many blocks, and one
        rows = context_trees.score_documents(documents(spark, texts), block_bytes).collect()
        assert {r.doc_id: r.score for r in rows} == pytest.approx(expected, rel=1e-5)
    long = [b"x" * 350, b"", b"short", b"y" * 99]  # longer than a slice
    cut = np.concatenate([found for _, _, found in context_trees.steps_of(long)])
    assert len(cut) == sum(map(len, long)) + len(long)
    monkeypatch.setattr(context_trees, "_SLICE", 10_000)
    assert np.array_equal(cut, np.concatenate([found for _, _, found in context_trees.steps_of(long)]))


def test_context_trees_beat_word_frequencies_on_held_out_texts(spark):
    rng, texts, langs = random.Random(6), [], []
    for i in range(400):  # made-up languages of random syllables
        syllables = [["ka", "lo", "mi", "tu", "re", "sa"], ["bro", "sch", "ein", "ung", "ver", "ar"]][i % 2]
        texts.append(" ".join("".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(50)))
        langs.append("ab"[i % 2])
    rows = context_trees.score_documents(documents(spark, texts, langs)).filter("held_out").collect()
    assert len(rows) > 30 and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_context_trees_tell_a_fluent_text_from_shuffled_words(spark):
    held_out = [i for i in range(300) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = [" ".join(WORDS * 3)] * 300
    for i in held_out[::2]:
        texts[i] = " ".join(random.Random(i).sample(WORDS * 3, 3 * len(WORDS)))
    bits = {r.doc_id: r.bits_per_byte for r in context_trees.score_documents(documents(spark, texts)).collect()}
    assert max(bits[i] for i in held_out[1::2]) < 0.5 * min(bits[i] for i in held_out[::2])


def test_chat_keeps_only_maximal_conversations(spark):
    turns = [("user", "hello"), ("assistant", "hi <|im_end|>"), ("user", None)]  # made-up chat
    rows = [(c, k, *turns[k]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for k in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, None, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit(0))
    found = {r.conv_id: (r.n_turns, r.rendered) for r in chat.render_conversations(df).collect()}
    assert set(found) == {2, 5, None} and found[5][0] == 1
    assert found[2][1].startswith("<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi < |im_end|>")
    assert found[None][1] == "<|im_start|>unknown\nx<|im_end|>\n"
    assert chat.render_conversations(df.limit(0)).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        packing.pack_documents(none, packing.tokenizer_definition("byte_bpe_50k.json")),
        simhash.near_duplicates(none), language.identify_languages(none), toxicity.score_toxicity(none, labels),
        personal_data.find_personal_data(none), context_trees.score_documents(none),
        bpe.encode_documents(none, packing.tokenizer_definition("word_bpe_49k.json")),
    ]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results += [embedding_links.embedding_links(vectors), neighbours.nearest(vectors, F.lit(True))]
    assert [r.count() for r in results] == [0] * 9


def test_model_spans_take_whole_numbers():
    text = "card 212346565978924, call 5551234567 now"
    assert personal_data._whole_number(text, 7, 18) == (5, 20)
    assert personal_data._whole_number(text, 0, 4) == (0, 4)
    assert personal_data._whole_number("12345", 2, 3) == (0, 5)


def test_language_stage_keeps_texts_that_no_label_explains(spark):
    df = documents(spark, [*ODD, "12 34"], [None] * (len(ODD) + 1)).filter("doc_id is not null")
    kept = language.keep_identified(df)
    assert kept.columns == df.columns
    # Null, empty and blank texts and one of digits alone go, all others stay, repeated ones too.
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]
    langs = ["x" if i % 2 else "y" for i in range(60)]
    texts = [("zug baum " if langs[i] == "x" else "ola casa ") * 5 + str(i) for i in range(60)]
    part = documents(spark, texts, [x if i < 50 else None for i, x in enumerate(langs)]).filter("doc_id is not null")
    assert [r.lang for r in language.keep_identified(part).orderBy("doc_id").collect()] == langs
    assert language.keep_identified(df.limit(0)).count() == 0


def test_many_languages_are_all_learned(spark):
    letters = [chr(0x4E00 + i) for i in range(250)]
    rows = [(i * 10 + n, a * 5 + str(n), a, None, None) for i, a in enumerate(letters) for n in range(10)]  # made up: one sign a language
    found = language.identify_languages(spark.createDataFrame(rows, DOCS))
    wrong = found.filter("held_out").join(spark.createDataFrame(rows, DOCS).select("doc_id", "lang"), "doc_id").filter("lang <> lang_pred")
    assert wrong.count() == 0
