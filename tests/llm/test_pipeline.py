"""The corpus pipeline on a small made-up folder of tables, odd and repeated rows included."""

import corpus_pipeline
from tests.llm.test_operators import ODD, documents, prose


def tables(spark, folder, texts, langs=None):
    documents(spark, texts, langs).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("grumf" in (t or ""))) for i, t in enumerate(texts) if i % 3]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_packs_them(spark, scratch):
    clean = [prose(i, 30) for i in range(60)]
    toxic = [prose(500 + i, 30) + " grumf snarlok grumf" for i in range(60)]  # made-up insults
    texts = [*clean, *toxic, clean[0], clean[1], *ODD]
    # No document has a language, which must not cost any of them its place.
    packed = corpus_pipeline.run(spark, tables(spark, scratch, texts, [None] * len(texts)))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(60)) <= kept
    assert not kept & {120, 121}
    assert len(kept & set(range(60, 120))) <= 3


def test_pipeline_on_empty_tables(spark, scratch):
    none = documents(spark, []).limit(0)
    none.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_identified_languages_decide_what_shares_a_sequence(spark, scratch):
    langs = ["x" if i % 2 else "y" for i in range(60)]  # two made-up languages; a sixth of the texts is unlabelled
    texts = [" ".join(f"{'zug baum' if lang == 'x' else 'ola casa'} {prose(i, 3)}" for _ in range(3)) for i, lang in enumerate(langs)]
    packed = corpus_pipeline.run(spark, tables(spark, scratch, texts, [lang if i < 50 else None for i, lang in enumerate(langs)]))
    rows = packed.filter("doc_id is not null").collect()
    assert {r.doc_id for r in rows} >= {50, 51}
    assert len({r.sequence_id for r in rows}) == len({(r.sequence_id, langs[r.doc_id]) for r in rows}) == 2
