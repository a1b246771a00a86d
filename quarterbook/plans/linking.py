"""Find the operator behind a published summary row from its name and state alone."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.functions.text import strip_white
from quarterbook.operators.joins import join_dimension
from quarterbook.plans.warehouse import load_registry
from quarterbook.tables import OPERATOR_REGISTRY, PUBLISHED_SUMMARIES, read_table, shared_folder


def _merged() -> list[Column]:
    """How the operators behind several names or states add up."""
    return [F.sum("candidates").alias("candidates"), F.min("operator_id").alias("operator_id")]


def name_words(name: str | None) -> list[str]:
    """The distinct words of a name, whatever its case, accents, punctuation and word order."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.category(c).startswith("M"))
    kept = [c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain.upper()]
    return sorted(set("".join(kept).split()))


def similar_sets(asked: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """For each word set of ``asked``, how many of ``known`` are how similar to it, by state.

    ``known`` holds ``words, state, candidates, operator_id``; the result holds
    ``asked, similarity, state, candidates, operator_id`` for sets that share
    ``least`` or more of their words.  Two such sets have a word in common among
    the first few of each, in any order that both follow; rare words come first.
    A pair is compared at the first word that it has in common there, and counted
    at once, so that no list of pairs is ever kept.
    """
    names = known.select("words").distinct()
    frequency = names.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("sets"))

    def first_words(sets: DataFrame, name: str) -> DataFrame:
        rare_first = F.sort_array(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "word")))
        ranked = sets.select("words", F.explode("words").alias("word")).join(frequency, "word", "left").groupBy("words").agg(rare_first["word"].alias("ranked"))
        needed = F.size("ranked") - F.ceil(F.size("ranked") * F.lit(least)) + 1
        first = ranked.select("words", F.slice("ranked", F.lit(1), needed.cast("int")).alias(f"{name}_first"))
        return first.select(F.col("words").alias(name), f"{name}_first", F.explode(f"{name}_first").alias("word"))

    spread = first_words(asked, "asked").repartition(4 * asked.sparkSession.sparkContext.defaultParallelism, "asked", "word")
    carried = first_words(names, "known").join(known.withColumnRenamed("words", "known"), "known")
    pairs = join_dimension(spread, carried, ["word"], "inner", spread=F.col("asked")).filter(
        F.col("word") == F.array_intersect("asked_first", "known_first")[0]
    )
    shared = F.size(F.array_intersect("asked", "known"))
    similarity = shared / (F.size("asked") + F.size("known") - shared)
    alike = pairs.select("asked", similarity.alias("similarity"), "state", "candidates", "operator_id").filter(F.col("similarity") >= least)
    return alike.groupBy("asked", "similarity", "state").agg(*_merged())


def most_similar_sets(asked: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """The rows of ``similar_sets`` with each asked set's highest similarity.

    Equal sets are looked for first and only sets without any go on to a lower
    similarity, at which common words pair many more of them.
    """
    found = []
    for level in (1.0, (1 + least) / 2, least):
        tallied = similar_sets(asked, known, level)
        highest = F.max("similarity").over(Window.partitionBy("asked"))
        found.append(tallied.withColumn("most", highest).filter("similarity = most").drop("most").checkpoint())
        asked = asked.join(found[-1].select(F.col("asked").alias("words")), "words", "left_anti").checkpoint()
    return functools.reduce(DataFrame.unionByName, found)


def link_summaries(summaries: DataFrame, registry: DataFrame, least: float = 0.5) -> DataFrame:
    """``line_id, operator_id, similarity, candidates`` for every row of ``summaries``.

    Candidates are the operators with the most similar name, those of the row's
    state if there are any.  Only a single candidate is named.  Equal names are
    compared once, however many rows or operators carry them.
    """
    ship_package(summaries.sparkSession)
    shared_folder(summaries.sparkSession)

    @F.pandas_udf("array<string>")
    def words(names: pd.Series) -> pd.Series:
        return names.map(lambda n: name_words(n if isinstance(n, str) else None))

    rows = summaries.select("line_id", words("razao_social").alias("asked"), F.upper(strip_white(F.col("uf"))).alias("state"))
    operators = registry.select(words("legal_name").alias("known"), "state", "operator_id")
    carried = operators.groupBy(F.col("known").alias("words"), "state").agg(F.count("*").alias("candidates"), F.min("operator_id").alias("operator_id"))
    found = most_similar_sets(rows.select(F.col("asked").alias("words")).distinct().checkpoint(), carried.checkpoint(), least)
    anywhere = found.groupBy("asked").agg(F.max("similarity").alias("similarity"), *_merged())
    in_state = found.filter("state is not null").groupBy("asked", "state").agg(*_merged())
    in_state = in_state.withColumnsRenamed({"candidates": "near", "operator_id": "near_id"})
    linked = rows.join(anywhere, "asked", "left").join(in_state, ["asked", "state"], "left")
    candidates = F.coalesce("near", "candidates", F.lit(0)).cast("bigint")
    return linked.select(
        "line_id", F.when(candidates == 1, F.coalesce("near_id", "operator_id")).alias("operator_id"), "similarity", candidates.alias("candidates")
    )


def link_summaries_job(spark: SparkSession, root: str) -> DataFrame:
    """The operator behind every published summary row."""
    registry = load_registry(read_table(spark, root, OPERATOR_REGISTRY), numbered=False).accepted
    return link_summaries(read_table(spark, root, PUBLISHED_SUMMARIES), registry)
