"""Personal data in texts: exact patterns, and a character model for what they miss.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  A bidirectional character LSTM with CRF transitions, trained on
windows in which those spans are labelled, adds spans written in other ways.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.llm.shared import DOCUMENTS
from quarterbook.llm.tagger import SequenceTagger
from quarterbook.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_ANCHOR = re.compile(r"[0-9@]")


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, done))
        at = text.find("@", done)
    return found


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches by start, then kind; matches that fail a kind's check are dropped, not retried."""
    spans = _emails(text)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


_DIGITS = frozenset("0123456789")
CORE, EDGE = 32, 16
WINDOW = CORE + 2 * EDGE
_MARKS = " \n\t@.-+()_%=\"':,;/#<>|*"


def _symbol_table() -> np.ndarray:
    """Symbol of each code point below 1024: one per mark, one for digits, small, capital and other letters."""
    table = np.full(1024, 5, np.uint8)
    for k in range(1024):
        c = chr(k)
        table[k] = 1 if c in "0123456789" else 2 if "a" <= c <= "z" else 3 if "A" <= c <= "Z" else 4 if c.isalpha() else 5
    for k, c in enumerate(_MARKS):
        table[ord(c)] = 6 + k
    return table


_SYMBOLS = _symbol_table()


def _window(text: str, core: int) -> np.ndarray:
    """Symbols of the window around core number ``core``; 0 lies outside the text."""
    start = core * CORE - EDGE
    codes = np.frombuffer(text[max(start, 0) : start + WINDOW].encode("utf-32-le", "replace"), np.uint32)
    found = np.zeros(WINDOW, np.uint8)
    begin = max(-start, 0)
    found[begin : begin + len(codes)] = _SYMBOLS[np.minimum(codes, len(_SYMBOLS) - 1)]
    return found


def _cores(text: str) -> np.ndarray:
    """Cores whose window holds a digit or ``@``, without which no personal data is written."""
    at = np.fromiter((m.start() for m in _ANCHOR.finditer(text)), np.int64)
    if not len(at):
        return at
    last = (at + EDGE) // CORE
    near = np.unique(np.concatenate([last, last - 1]))
    return near[(near >= 0) & (near * CORE < len(text))]


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    """Per character: 0 outside, 1 + 2 x kind at a span's start, one more inside."""
    tags = np.zeros(len(text), np.int8)
    for start, kind, end in sorted(spans, key=lambda s: s[0] - s[2]):
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * kind
            tags[start] = 1 + 2 * kind
    return tags


def fit_tagger(texts: list[str], most_windows: int = 6000) -> SequenceTagger | None:
    """Train on windows with a digit or ``@``; None where the texts hold no span at all.

    Spans are those of the patterns.  Every third phone number is shown
    without its country code, so that the model learns the shape beyond them.
    """
    windows, tags, seen = [], [], 0
    for text in texts:
        spans = pattern_spans(text)
        phones = [s for s in spans if s[1] == 3]
        for start, _, end in reversed(phones):
            seen += 1
            code = re.match(r"\+[0-9]{1,3}[ -]", text[start:end])
            if seen % 3 == 0 and code:
                text = text[:start] + text[start + code.end() :]
                cut = code.end()
                spans = [
                    (a, k, b - cut) if a == start and k == 3 else (a - cut, k, b - cut) if a > start else (a, k, b)
                    for a, k, b in spans
                    if k == 3 or a >= end or b <= start
                ]
        padded = np.concatenate([np.zeros(EDGE, np.int8), _tags(text, spans), np.zeros(WINDOW, np.int8)])
        for core in _cores(text):
            windows.append(_window(text, core))
            tags.append(padded[core * CORE : core * CORE + WINDOW])
    if not windows:
        return None
    chosen = np.random.default_rng(2).permutation(len(windows))[:most_windows]
    windows, tags = np.stack(windows)[chosen], np.stack(tags)[chosen].astype(np.int64)
    if not tags.any():
        return None
    model = SequenceTagger(6 + len(_MARKS), 1 + 2 * len(KINDS))
    model.fit(windows, tags)
    return model


def _likely(text: str, kind: int) -> bool:
    """Whether a span found by the model has what any writing of its kind needs."""
    digits = len(_NOT_DIGIT.sub("", text))
    return ("@" in text and len(text) >= 6, 4 <= digits <= 12 and text.count(".") == 3, 12 <= digits <= 19, 7 <= digits <= 15)[kind]


def _whole_number(text: str, start: int, end: int) -> tuple[int, int]:
    """The span, widened where it begins or ends within a run of digits."""
    if start < end and text[start] in _DIGITS:
        while start and text[start - 1] in _DIGITS:
            start -= 1
    if start < end and text[end - 1] in _DIGITS:
        while end < len(text) and text[end] in _DIGITS:
            end += 1
    return start, end


def model_spans(texts: list[str], model: SequenceTagger, batch: int = 4096) -> list[list[Span]]:
    """Spans of each text by the model.

    Windows overlap by half.  Each character takes its tag from the window in
    whose core it lies, and spans are then read off the whole text, so one that
    crosses windows stays one span.  A span never leaves out part of a number.
    """
    wanted = [(i, int(core)) for i, text in enumerate(texts) for core in _cores(text)]
    found: list[list[Span]] = [[] for _ in texts]
    opened: list | None = None  # text, kind, start, end

    def close() -> None:
        if opened:
            i, kind, start, end = opened
            while start < end and texts[i][start].isspace():
                start += 1
            while start < end and texts[i][end - 1] in " \n\t.,;:":
                end -= 1
            before = found[i][-1][2] if found[i] else 0
            start, end = _whole_number(texts[i], max(start, before), end)
            if start < end and _likely(texts[i][start:end], kind):
                found[i].append((start, kind, end))

    for at in range(0, len(wanted), batch):
        some = wanted[at : at + batch]
        tags = model.decode(np.stack([_window(texts[i], core) for i, core in some]))[:, EDGE : EDGE + CORE]
        for row, place in zip(*np.nonzero(tags)):
            i, core = some[row]
            position, tag = core * CORE + int(place), int(tags[row, place])
            if position >= len(texts[i]):
                continue
            kind, starts = (tag - 1) // 2, tag % 2 == 1
            if opened and opened[:2] == [i, kind] and opened[3] == position and not starts:
                opened[3] = position + 1
            else:
                close()
                opened = [i, kind, position, position + 1]
    close()
    return found


def personal_spans(texts: list[str], model: SequenceTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and all spans: those and the model's that overlap none of them."""
    result = []
    added = model_spans(texts, model) if model else [[] for _ in texts]
    for text, more in zip(texts, added):
        base = pattern_spans(text)
        free = [s for s in more if all(s[2] <= a or b <= s[0] for a, _, b in base)]
        result.append((base, sorted(base + free)))
    return result


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def fit_on_documents(documents: DataFrame, rows: int = 1000) -> SequenceTagger | None:
    """Train on ``rows`` different texts that hold a digit or ``@``, those with the smallest hash.

    The hashes are sorted first; only the chosen texts then reach the driver.
    """
    ready = documents.select(F.col("text").cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
    hashed = ready.select("text", F.xxhash64("text").alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    if last is None:
        return None
    sample = hashed.filter(F.col("hash") <= last).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").collect()
    return fit_tagger([r["text"] for r in sample])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, span counts and spans for every row of ``documents``.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` describe
    the pattern matches, ``spans`` lists those and the model's, each as
    kind:start:end in characters.  A null text counts as empty; repeated rows
    give repeated results, an empty table none, and long texts are read whole.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(fit_on_documents(documents))

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base, all_spans in personal_spans([t if isinstance(t, str) else "" for t in texts], shared.value):
            kinds = [k for _, k, _ in base]
            digest = hashlib.sha256(_written(base).encode()).hexdigest()
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), digest, _written(all_spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    found = documents.select("doc_id", spans(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.*")


def mask_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans merge into the first."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_column(spark: SparkSession, text: Column, model: SequenceTagger | None) -> Column:
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        own = [t if isinstance(t, str) else None for t in texts]
        spans = personal_spans([t or "" for t in own], shared.value)
        return pd.Series([None if t is None else mask_text(t, s) for t, (_, s) in zip(own, spans)], dtype=object)

    return masked(text.cast("string"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; null texts stay null."""
    return documents.withColumn("text", mask_column(documents.sparkSession, F.col("text"), fit_on_documents(documents)))


def find_personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, root, DOCUMENTS))
