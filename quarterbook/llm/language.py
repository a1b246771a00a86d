"""Language identification with a string kernel.

Two texts are similar when they share n-grams: the blended-spectrum presence
kernel counts the distinct byte n-grams of one to three bytes that occur in
both, divided by the geometric mean of each text's own number.  A Nyström
approximation over landmark texts turns the kernel into features, and kernel
ridge regression learns one score per language against the rest.
"""

from __future__ import annotations

import functools
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.shared import DOCUMENTS, id_remainder, unused_name
from quarterbook.tables import read_table

UNDETERMINED = "und"
MISSING = np.uint16(65535)


def _grams(text: str) -> np.ndarray:
    """Codes of the text's one- to three-byte n-grams, repeats included; length and bytes make a code."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.int32)
    raw[(raw >= 9) & (raw <= 13)] = 32
    pairs = raw[:-1] << 8 | raw[1:]
    return np.concatenate([raw, pairs + (1 << 8), (pairs[:-1] << 8 | raw[2:]) + (1 << 8) + (1 << 16)])


class LanguageModel:
    """The fitted classifier: a weight per language for each landmark n-gram.

    Kernel values are linear in the presence of n-grams, so landmark texts,
    Nyström map and ridge coefficients fold into one matrix, by which batches
    of presence vectors are multiplied.
    """

    def __init__(self, grams: np.ndarray, weights: np.ndarray, languages: list[str]):
        self.grams, self.weights, self.languages = grams, weights, languages

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], landmarks: int = 50, ridge: float = 1e-2) -> LanguageModel:
        """``landmarks``: texts of each language that serve as landmarks, the first ones given."""
        languages = sorted(set(langs))
        if not languages:
            return cls(np.zeros(0, np.int32), np.zeros((0, 0), np.float32), [])
        found = [np.unique(_grams(t)) for t in texts]
        of = np.array([languages.index(x) for x in langs])
        chosen = np.concatenate([np.flatnonzero(of == k)[:landmarks] for k in range(len(languages))])
        counted, times = np.unique(np.concatenate([found[i] for i in chosen]), return_counts=True)
        grams = np.sort(counted[np.argsort(-times, kind="stable")[: int(MISSING)]])
        present = np.zeros((len(texts), len(grams)), np.float32)
        for row, own in zip(present, found):
            row[np.searchsorted(grams, np.intersect1d(own, grams, assume_unique=True))] = 1
        present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        base = present[chosen]
        values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
        keep = values > 1e-6 * values[-1]
        nystrom = vectors[:, keep] / np.sqrt(values[keep])
        features = (present @ base.T) @ nystrom
        share = np.bincount(of, minlength=len(languages))[of]
        scaled = features / share[:, None]  # every language weighs the same
        target = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0 / max(len(languages) - 1, 1))
        solved = np.linalg.solve(features.T @ scaled + ridge * np.eye(features.shape[1]) / len(texts), scaled.T @ target)
        return cls(grams, (base.T @ (nystrom @ solved)).astype(np.float32), languages)

    @functools.cached_property
    def _place(self) -> np.ndarray:
        place = np.full((1 << 8) + (1 << 16) + (1 << 24), MISSING, np.uint16)
        place[self.grams] = np.arange(len(self.grams))
        return place

    def presence(self, text: str, row: np.ndarray, block: int = 1 << 20) -> None:
        """Mark the text's landmark n-grams in ``row``, whose last cell takes all others."""
        for at in range(0, max(len(text), 1), block):
            row[np.minimum(self._place[_grams(text[max(at - 2, 0) : at + block])], len(self.grams))] = 1

    def predict(self, texts: list[str | None], batch: int = 64) -> tuple[list[str], np.ndarray]:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        asked = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        for at in range(0, len(asked), batch):
            some = asked[at : at + batch]
            present = np.zeros((len(some), len(self.grams) + 1), np.float32)
            for row, i in zip(present, some):
                self.presence(texts[i], row)
            present = present[:, :-1]
            margins = present @ self.weights / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
            names[some] = np.array(self.languages, object)[margins.argmax(axis=1)]
            scores[some] = (odds / odds.sum(axis=1, keepdims=True)).max(axis=1)
        return list(names), scores


@functools.lru_cache(maxsize=2)
def _model(pickled: bytes) -> LanguageModel:
    return pickle.loads(pickled)


def fit_language_model(labelled: DataFrame, rows_per_language: int = 300) -> LanguageModel:
    """Fit on a sample of ``doc_id, text, lang``: up to ``rows_per_language`` texts of each language.

    The sample holds the ids with the smallest hash, so it is the same in every
    run, and one text of each id; rows without text or language are left out.
    """
    ready = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = ready.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    ids = ranked.filter(F.col("place") <= rows_per_language).select("doc_id", "lang").distinct()
    texts = ready.join(F.broadcast(ids), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    rows = sorted(texts.collect(), key=lambda r: (r["doc_id"], r["lang"]))
    return LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def language_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pickle.dumps(model))

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = _model(shared.value).predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang": names, "score": scores})

    return predicted(text.cast("string"))


def identify_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``documents``.

    Learns from the text and language of documents outside the held-out fifth
    (CRC-32 of the id, modulo 5, is 0).  Null texts and texts without a letter
    get ``und`` and score 0, as does everything where no row has a language.
    """
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_language_model(documents.filter(~held_out))
    found = documents.select(
        "doc_id", held_out.alias("held_out"), language_column(documents.sparkSession, F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(documents: DataFrame) -> DataFrame:
    """``documents`` without null texts and texts without a letter, whose language nobody can tell.

    A missing ``lang`` of the others is filled with the predicted language.
    Where no row has a language there is none to learn, and it stays null.
    """
    spoken = documents.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    model = fit_language_model(documents.filter(id_remainder("doc_id", 5) != 0))
    predicted = F.nullif(language_column(documents.sparkSession, F.col("text"), model)["lang"], F.lit(UNDETERMINED))
    found = unused_name(documents, "found")
    return spoken.withColumn(found, predicted).withColumn("lang", F.coalesce("lang", found)).drop(found)


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, root, DOCUMENTS))
