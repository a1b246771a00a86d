"""Prepare a document table for language-model training, one stage after another.

Each stage takes the documents that the stage before it kept, as stored
Parquet, and returns documents with the same columns; the last one returns the
packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import language, packing, personal_data, simhash, toxicity
from quarterbook.llm.shared import DOCUMENTS, LABELS, stored
from quarterbook.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told; fill missing languages of the others, by which they are packed."""
    return language.keep_identified(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on ``labels``, scores 0.5 or more."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, LABELS))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: four-word shingles, at most four differing bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens, each of one language."""
    return packing.pack_documents(docs, packing.tokenizer_definition("byte_bpe_50k.json"), apart="lang")


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every result but the last is stored before the next stage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
