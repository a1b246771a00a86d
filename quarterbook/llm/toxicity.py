"""Toxicity scores by weak supervision.

Many simple voters, each a word or word beginning that toxic texts favour,
vote on texts without their labels.  A generative label model estimates from
the votes alone how often each voter fires on toxic and on clean texts, and
which voters fire together and must share one say.  Its posterior labels train
a linear classifier on the presence of words and word beginnings.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.shared import DOCUMENTS, LABELS, id_remainder, unused_name
from quarterbook.tables import read_table

_BEGINNINGS = (4, 5, 6)
# ASCII capitals become small and other ASCII characters but letters become spaces.
_LETTERS_ONLY = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def text_features(text: str | None) -> set[bytes]:
    """The text's distinct words, and their beginnings of a few lengths marked with ``*``."""
    words = set((text or "").encode().translate(_LETTERS_ONLY).split())
    found = set(words)
    for n in _BEGINNINGS:
        found.update([w[:n] + b"*" for w in words if len(w) >= n])
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, first: np.ndarray, share: float, trust: float = 3, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the positive class for each row of ``votes`` (0 or 1 per voter).

    Expectation-maximisation over each voter's firing rate in both classes,
    started from the guess ``first``.  ``share`` is the positive class's share
    of all texts, whatever that of the rows given.  A silent voter abstains and says nothing
    of the class.  Voters that still correlate within a class share their
    evidence: each one's weight is divided by the sum of its squared
    correlations, and none counts against the class it was chosen for.
    ``first`` itself keeps one vote of log-odds ``trust``, so that the classes
    stay what it says they are.
    """
    posterior = np.clip(first.astype(float), 0.02, 0.98)
    n, prior = len(votes), np.log(share / (1 - share))
    for _ in range(rounds):
        rate = []
        for own in (posterior, 1 - posterior):
            rate.append((own @ votes + 0.5) / (own.sum() + 1 + n * 1e-4))
        left = votes - posterior[:, None] * rate[0] - (1 - posterior)[:, None] * rate[1]
        spread = np.sqrt((left**2).mean(axis=0)) + 1e-9
        together = ((left.T @ left) / n / spread / spread[:, None]) ** 2
        weight = 1 / np.maximum(together.sum(axis=0), 1)
        fires = np.maximum(np.log(rate[0] / rate[1]), 0) * weight
        updated = _sigmoid(votes @ fires + prior + trust * (2 * first - 1))
        if np.abs(updated - posterior).max() < 1e-4:
            return updated
        posterior = updated
    return posterior


class ToxicityModel:
    """Weights of words and word beginnings, and a bias."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(
        cls, texts: list[str], toxic: list[int], share: float, voters: int = 200, features: int = 2000, least_favour: float = 10
    ) -> ToxicityModel:
        """``toxic`` serves to choose the voters and to weigh in on the label model.
        ``share`` is the toxic share of the texts from which these were drawn.

        Both voters and classifier features are words whose link with a class
        is too strong for chance: a G-statistic of ``least_favour`` or more.
        """
        labels = np.array(toxic, float)
        if not len(labels) or labels.min() == labels.max():
            return cls({}, -4.0 if not labels.sum() else 4.0)
        counts = [Counter(), Counter()]
        for text, label in zip(texts, toxic):
            counts[label].update(text_features(text))
        sizes = [len(labels) - labels.sum(), labels.sum()]

        def favour(feature: bytes) -> float:  # signed G-statistic, so rare and chance findings rank low
            a, b = counts[1][feature], counts[0][feature]
            expected = (a + b) * sizes[1] / len(labels)
            other = a + b - expected
            g = a * np.log(max(a, 1e-9) / expected) + b * np.log(max(b, 1e-9) / max(other, 1e-9))
            return g if a > expected else -g

        found_favour = {f: favour(f) for f, a in counts[1].items() if a + counts[0][f] >= 4}
        found_favour |= {f: favour(f) for f, b in counts[0].items() if b >= 20}
        telling = sorted((f for f, g in found_favour.items() if abs(g) >= least_favour), key=lambda f: (-found_favour[f], f))
        chosen = [f for f in telling[:voters] if found_favour[f] > 0]
        if not chosen:
            return cls({}, float(np.log(sizes[1] / sizes[0])))
        names = {f: i for i, f in enumerate(dict.fromkeys(telling[: features // 2] + telling[-features // 2 :]))}
        present = np.zeros((len(texts), len(names)), np.float32)
        for row, text in zip(present, texts):
            row[[names[f] for f in text_features(text) & names.keys()]] = 1
        target = label_model(present[:, [names[f] for f in chosen]].astype(float), labels, share)
        target = target.astype(np.float32)
        weights, bias = np.zeros(len(names), np.float32), 0.0
        square, square_bias = np.full(len(names), 1e-8, np.float32), 1e-8
        for _ in range(1000):  # Adagrad on the logistic loss against soft labels
            gap = _sigmoid(present @ weights + np.float32(bias)) - target
            slope = present.T @ gap / len(texts) + 1e-4 * weights
            square, square_bias = square + slope**2, square_bias + gap.mean() ** 2
            weights -= 0.3 * slope / np.sqrt(square)
            bias -= 0.3 * gap.mean() / np.sqrt(square_bias)
        return cls({f: float(weights[i]) for f, i in names.items()}, float(bias))

    def score(self, texts) -> np.ndarray:
        get, known = self.weights.get, self.weights.keys()
        return _sigmoid(np.array([self.bias + sum(map(get, text_features(t) & known)) for t in texts], float))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ToxicityModel:
    """Fit on up to ``rows_per_class`` labelled texts of each class, those with the smallest hash of their id."""
    ready = labels.filter(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    toxic_rows, rows = ready.agg(F.count_if(F.col("toxic") == 1), F.count("toxic")).first()
    share = min(max(toxic_rows / max(rows, 1), 0.01), 0.99)
    order = F.xxhash64("doc_id")
    chosen = [ready.filter(F.col("toxic") == k).orderBy(order, "doc_id").limit(rows_per_class) for k in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or "", r["toxic"]))
    return ToxicityModel.fit([r["text"] or "" for r in rows], [r["toxic"] for r in rows], share)


def toxicity_column(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t if isinstance(t, str) else None for t in texts]))

    return score(text.cast("string"))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    Learns from ``labels`` outside the held-out fifth (CRC-32 of the id, modulo
    5, is 0).  Null and empty texts get the classifier's bias as evidence; with
    labels of one class only, every text gets that class.
    """
    model = fit_toxicity_model(documents, labels.filter(id_remainder("doc_id", 5) != 0))
    scored = documents.select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        toxicity_column(documents.sparkSession, F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those whose toxicity score is 0.5 or more."""
    model = fit_toxicity_model(documents, labels.filter(id_remainder("doc_id", 5) != 0))
    score = unused_name(documents, "score")
    scored = documents.withColumn(score, toxicity_column(documents.sparkSession, F.col("text"), model))
    return scored.filter(F.col(score) < 0.5).drop(score)


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, root, DOCUMENTS), read_table(spark, root, LABELS))
