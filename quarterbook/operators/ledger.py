"""Parsing of raw ledger lines into typed expense rows.

Input is one row per physical line of every ledger file, keyed by
``(archive, member, line_no)``.  Line 1 of a member is its header.  Files
differ in delimiter, quoting, header spelling and column order, so every
member is first described by one row of a *member catalog* built from its
header alone: delimiter, canonical column names, column positions, period and
acceptance.  Data lines then join that catalog (a small table, broadcast when
its size allows) and pick their fields by position with native regular
expressions; no data line crosses into Python and no line is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.dates import parse_date
from quarterbook.functions.numbers import MONEY, decimal_from_dotted, dotted_text
from quarterbook.functions.periods import base_name, parse_period
from quarterbook.functions.text import strip_white
from quarterbook.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_dimension

# Field delimiters, in the order they are tried on a header line.
DELIMITERS = (";", ",", "\t", "|")

# Canonical ledger column names produced by header normalisation.
ENTRY_DATE = "entry_date"
ACCOUNT_CODE = "account_code"
DESCRIPTION = "description"
OPERATOR_ID = "operator_id"
OPENING = "opening_balance"
CLOSING = "closing_balance"

# Why a member is not consolidated, in the order the tests are applied.
REJECT_REASONS = (
    "not_csv",
    "no_delimiter",
    "no_period",
    "quarter_out_of_range",
    "duplicate_role",
    "missing_column",
)

MEMBER_KEY = ["archive", "member"]
LINE_KEY = ["archive", "member", "line_no"]


def _field_pattern(delimiter: str) -> str:
    """Regex matching one delimiter and the field after it, quotes respected.

    Each field is a run of characters other than the delimiter or a quote,
    and of quoted segments (which may hold the delimiter; ``""`` inside a
    quoted field is two adjacent segments).  An unterminated quote runs to
    the end of the line.  The line is prefixed with one delimiter so every
    match consumes at least one character and empty fields are kept.
    """
    outside = "\\|" if delimiter == "|" else delimiter
    return outside + '((?:[^' + delimiter + '"]++|"[^"]*+"?)*+)'


def split_fields_with(text: Column, delimiter: str) -> Column:
    """Raw (still quoted) fields of ``text`` split at ``delimiter`` outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(delimiter), text), F.lit(_field_pattern(delimiter)), 1)


def split_fields(text: Column, delimiter: Column) -> Column:
    """Raw fields of ``text`` split at a per-row ``delimiter`` (one of ``DELIMITERS``).

    A line without any double quote is split with a plain split on the
    delimiter, which gives the same fields much faster; only lines holding a
    quote pay for the quote-aware regular expression.  Both patterns are built
    from the row's delimiter, so the generated code holds one split of each
    kind rather than one per delimiter; Spark compiles a pattern again only
    when it changes from one row to the next, which is rare because the lines
    of a member share their delimiter.
    """
    outside = F.when(delimiter == "|", F.lit("\\|")).otherwise(delimiter)
    field_pattern = F.concat(outside, F.lit("((?:[^"), delimiter, F.lit('"]++|"[^"]*+"?)*+)'))
    quote_aware = F.regexp_extract_all(F.concat(delimiter, text), field_pattern, 1)
    return F.when(text.contains('"'), quote_aware).otherwise(F.split(text, outside, -1))


def unquote(field: Column) -> Column:
    """Remove the quotes around a field; a doubled quote inside becomes one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Unquoted field at a 1-based position; null when absent or position is 0."""
    return F.when(position > 0, unquote(F.try_element_at(fields, position)))


def compute_once(rows: DataFrame, kept: list[Column | str], computed: dict[str, Column]) -> DataFrame:
    """``kept`` and ``computed`` columns of ``rows``, each computed once a row whatever is asked of it later.

    Spark moves later filters below a projection by repeating its expressions
    in them, several times for nested ones.  It moves none below an explode.
    """
    once = F.explode(F.array(F.struct(*[c.alias(name) for name, c in computed.items()]))).alias("__once")
    return rows.select(*kept, once).select("*", "__once.*").drop("__once")


def pick_fields(joined: DataFrame, kept: list[Column | str], positions: dict[str, Column]) -> DataFrame:
    """``kept`` columns of lines with their layout, and the unquoted fields at ``positions``; lines are split once."""
    split = joined.withColumn("fields", split_fields(F.col("text"), F.col("delimiter")))
    return compute_once(split, kept, {name: field_at(F.col("fields"), at) for name, at in positions.items()})


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without one trailing carriage return and, on line 1, without a BOM."""
    line = F.col("line")
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    text = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)
    return lines.withColumn("text", text)


def header_name(header: Column) -> Column:
    """Canonical column name of one header field, first matching rule wins.

    On the trimmed, lower-cased header: contains ``data`` or starts with ``dt``
    is the entry date; ``conta`` the account; ``desc`` the description; ``reg``
    and ``ans`` the operator; ``saldo`` with ``inicial`` or ``final`` the
    opening or closing balance.  Other headers keep their text unchanged.
    """
    h = F.lower(strip_white(header))
    return (
        F.when(h.contains("data") | h.startswith("dt"), F.lit(ENTRY_DATE))
        .when(h.contains("conta"), F.lit(ACCOUNT_CODE))
        .when(h.contains("desc"), F.lit(DESCRIPTION))
        .when(h.contains("reg") & h.contains("ans"), F.lit(OPERATOR_ID))
        .when(h.contains("saldo") & h.contains("inicial"), F.lit(OPENING))
        .when(h.contains("saldo") & h.contains("final"), F.lit(CLOSING))
        .otherwise(header)
    )


def choose_delimiter(header: Column) -> Column:
    """First delimiter that splits the header into two or more fields, else null."""
    expr = None
    for d in DELIMITERS:
        hit = F.size(split_fields_with(header, d)) >= 2
        expr = F.when(hit, F.lit(d)) if expr is None else expr.when(hit, F.lit(d))
    return expr


def member_catalog_from_headers(
    lines: DataFrame, require_csv_name: bool = True, file_name: Column | None = None
) -> DataFrame:
    """One row per member that has a line 1, describing its layout and acceptance.

    ``file_name`` tells the name that shows a member's kind and period, by
    default its own.

    Columns: archive, member, year, quarter, delimiter, headers (unquoted header
    fields), names (canonical names), duplicate (two fields share a name),
    operator_pos, opening_pos, closing_pos, date_pos, account_pos (1-based, 0 when absent),
    reason (null when accepted) and accepted.
    """
    header_rows = clean_lines(lines.filter(F.col("line_no") == 1).select(*LINE_KEY, "line"))
    named = F.col("member") if file_name is None else file_name
    is_csv = F.lower(named).endswith(".csv") if require_csv_name else F.lit(True)
    period = parse_period(base_name(named))
    cat = header_rows.select(
        *MEMBER_KEY,
        period["year"].alias("year"),
        period["quarter"].alias("quarter"),
        F.when(is_csv, choose_delimiter(F.col("text"))).alias("delimiter"),
        is_csv.alias("is_csv"),
        F.col("text").alias("header_text"),
    )
    cat = cat.withColumn(
        "headers",
        F.when(
            F.col("delimiter").isNotNull(),
            F.transform(split_fields(F.col("header_text"), F.col("delimiter")), unquote),
        ),
    )
    cat = cat.withColumn("names", F.transform("headers", header_name))
    cat = cat.withColumn("duplicate", F.size(F.array_distinct("names")) < F.size("names"))
    for col_name, role in (
        ("operator_pos", OPERATOR_ID),
        ("opening_pos", OPENING),
        ("closing_pos", CLOSING),
        ("date_pos", ENTRY_DATE),
        ("account_pos", ACCOUNT_CODE),
    ):
        cat = cat.withColumn(col_name, F.coalesce(F.array_position("names", role), F.lit(0)).cast("int"))
    reason = (
        F.when(~F.col("is_csv"), F.lit("not_csv"))
        .when(F.col("delimiter").isNull(), F.lit("no_delimiter"))
        .when(F.col("year").isNull() | F.col("quarter").isNull(), F.lit("no_period"))
        .when(~F.col("quarter").between(1, 4), F.lit("quarter_out_of_range"))
        .when(F.col("duplicate"), F.lit("duplicate_role"))
        .when(
            (F.col("operator_pos") == 0) | (F.col("opening_pos") == 0) | (F.col("closing_pos") == 0),
            F.lit("missing_column"),
        )
    )
    return cat.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("header_text")


def spread_lines(lines: DataFrame) -> DataFrame:
    """Hash-spread lines over all cores when the scan yields fewer partitions than that.

    Parsing is CPU-bound; a few large input files give a few scan tasks, and
    spreading their lines by key (no sort, deterministic) lets every core
    parse.  Inputs that already have enough partitions are left as they are.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores, *LINE_KEY)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with ``text`` cleaned."""
    body = lines.filter(F.col("line_no") > 1).select(*LINE_KEY, "line")
    return clean_lines(spread_lines(body)).filter(F.col("text") != "")


def attach_layout(
    lines: DataFrame,
    catalog: DataFrame,
    columns: list[str],
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Data lines joined to the catalog columns they need (inner join on the member)."""
    layout = catalog.select(*MEMBER_KEY, *columns)
    return join_dimension(
        data_lines(lines),
        layout,
        MEMBER_KEY,
        "inner",
        spread=F.col("line_no"),
        max_broadcast_rows=max_broadcast_rows,
    )


def expense_fields(
    lines: DataFrame,
    catalog: DataFrame,
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Operator, balances, date and period of every data line of accepted members.

    Columns: archive, member, line_no, year, quarter, operator_raw, opening_raw,
    closing_raw, date_raw (null when the member has no date column), has_date.
    """
    accepted = catalog.filter(F.col("accepted"))
    joined = attach_layout(
        lines,
        accepted,
        ["year", "quarter", "delimiter", "operator_pos", "opening_pos", "closing_pos", "date_pos"],
        max_broadcast_rows=max_broadcast_rows,
    )
    roles = ("operator", "opening", "closing", "date")
    return pick_fields(
        joined,
        [*LINE_KEY, "year", "quarter", (F.col("date_pos") > 0).alias("has_date")],
        {f"{role}_raw": F.col(f"{role}_pos") for role in roles},
    ).select(*LINE_KEY, "year", "quarter", *[f"{role}_raw" for role in roles], "has_date")


def balance_delta(fields: DataFrame) -> DataFrame:
    """Add ``opening``, ``closing`` and ``amount = closing - opening`` (null if either is null).

    Balances are read as ``parse_decimal_comma`` reads them.  The cleaned
    texts get their own projection first: the shape check and the cast then
    share one cleaning per field, which Spark would otherwise repeat because
    the cast sits in a conditional branch.
    """
    staged = fields.withColumn("_opening_text", dotted_text(F.col("opening_raw"))).withColumn(
        "_closing_text", dotted_text(F.col("closing_raw"))
    )
    out = staged.withColumn("opening", decimal_from_dotted(F.col("_opening_text")))
    out = out.withColumn("closing", decimal_from_dotted(F.col("_closing_text")))
    out = out.withColumn("amount", (F.col("closing") - F.col("opening")).try_cast(MONEY))
    return out.drop("_opening_text", "_closing_text")


def flag_period_mismatch(fields: DataFrame) -> DataFrame:
    """Add ``mismatch``: the line's date is missing, unreadable or outside the member's quarter.

    Members without a date column are never flagged.  The trimmed text and
    the parsed date each get their own projection, so every line is trimmed
    and parsed once although the checks refer to them several times.
    """
    staged = fields.withColumn("_date_text", strip_white(F.col("date_raw")))
    staged = staged.withColumn("_entry", parse_date(F.col("_date_text")))
    entry = F.col("_entry")
    differs = (F.year(entry) != F.col("year")) | (F.quarter(entry) != F.col("quarter"))
    mismatch = F.when(~F.col("has_date"), F.lit(False)).otherwise(F.coalesce(differs, F.lit(True)))
    return staged.withColumn("mismatch", mismatch).drop("_date_text", "_entry")


def flag_suspicious(rows: DataFrame) -> DataFrame:
    """Add ``suspicious``: amount zero or negative, or a period mismatch.  Never null."""
    non_positive = F.coalesce(F.col("amount") <= 0, F.lit(False))
    return rows.withColumn("suspicious", non_positive | F.col("mismatch"))


def operator_code(raw: Column) -> Column:
    """Operator field with surrounding white space removed; empty becomes null."""
    trimmed = strip_white(raw)
    return F.when(trimmed != "", trimmed)


EXPENSE_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "operator_id",
    "legal_name",
    "year",
    "quarter",
    "amount",
    "suspicious",
]


def expense_rows(fields: DataFrame) -> DataFrame:
    """Typed expense rows (the consolidated table) from extracted ledger fields."""
    flagged = flag_suspicious(flag_period_mismatch(balance_delta(fields)))
    return flagged.select(
        *LINE_KEY,
        operator_code(F.col("operator_raw")).alias("operator_id"),
        F.lit(None).cast("string").alias("legal_name"),
        F.col("year").cast("smallint").alias("year"),
        F.col("quarter").cast("smallint").alias("quarter"),
        F.col("amount"),
        F.col("suspicious"),
    )


def long_fields(
    lines: DataFrame,
    catalog: DataFrame,
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row per field of every data line of members with a delimiter.

    Columns: archive, member, line_no, field_no (from 1), delimiter, header (the
    header field at that position, null beyond the header) and value.
    """
    readable = catalog.filter(F.col("delimiter").isNotNull())
    joined = attach_layout(lines, readable, ["delimiter", "headers"], max_broadcast_rows=max_broadcast_rows)
    exploded = joined.select(
        *LINE_KEY,
        "delimiter",
        "headers",
        F.posexplode(split_fields(F.col("text"), F.col("delimiter"))).alias("pos", "raw"),
    )
    return exploded.select(
        *LINE_KEY,
        (F.col("pos") + 1).cast("int").alias("field_no"),
        "delimiter",
        F.try_element_at(F.col("headers"), F.col("pos") + 1).alias("header"),
        unquote(F.col("raw")).alias("value"),
    )


def header_fields(catalog: DataFrame) -> DataFrame:
    """One row per header field: archive, member, field_no, header, name, duplicate."""
    readable = catalog.filter(F.col("delimiter").isNotNull())
    exploded = readable.select(
        *MEMBER_KEY,
        "names",
        F.posexplode("headers").alias("pos", "header"),
    )
    name = F.try_element_at(F.col("names"), F.col("pos") + 1)
    same = F.size(F.filter(F.col("names"), lambda n: n == name))
    return exploded.select(
        *MEMBER_KEY,
        (F.col("pos") + 1).cast("int").alias("field_no"),
        "header",
        name.alias("name"),
        (same > 1).alias("duplicate"),
    )
