"""Audits of the ledger files: balances carried over, files that repeat each other, and expenses against revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.operators.ledger import MEMBER_KEY
from quarterbook.plans.filings import PERIOD, account_amounts, account_balances, dealt, leaf_account_totals, line_tasks
from quarterbook.plans.warehouse import load_registry
from quarterbook.tables import LEDGER_LINES, OPERATOR_REGISTRY, read_table, run_folder, stored_rows

MONEY = "decimal(38,2)"


def period_number(year: Column, quarter: Column) -> Column:
    """Calendar quarters in a row, across year ends."""
    return year.cast("int") * 4 + quarter - 1


def _whole_sum(column: str, counted: Column) -> Column:
    """Sum over the counted rows: zero without any, null if one of them is null."""
    missing = F.count_if(counted & F.col(column).isNull())
    return F.when(missing == 0, F.coalesce(F.sum(F.when(counted, F.col(column))), F.lit(0))).cast(MONEY)


def balance_continuity(balances: DataFrame, tasks: int | None = None) -> DataFrame:
    """Compare each account's opening balance with its closing balance of the quarter before.

    Operators are checked in quarters that follow one for which they filed too;
    an account may be missing in either.  ``status`` is ``carried`` (equal),
    ``restarted`` (a year opens with zero), ``broken``, or ``unknown`` when a
    balance is missing.  Lines are summed per account first; each sum then
    stands once in its own quarter and once in the next.  ``tasks`` is the
    number of tasks that share the work.
    """
    every = F.lit(True)
    sums = (
        dealt(balances.filter("operator_id is not null and account is not null"), tasks, "operator_id", "account")
        .groupBy("operator_id", "account", period_number(F.col("year"), F.col("quarter")).alias("period"))
        .agg(_whole_sum("opening", every).alias("opening"), _whole_sum("closing", every).alias("closing"))
    )
    current = F.col("later") == 0
    placed = sums.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("period", F.col("period") + F.col("later"))
    paired = placed.groupBy("operator_id", "period", "account").agg(
        _whole_sum("closing", ~current).alias("previous_closing"),
        _whole_sum("opening", current).alias("opening"),
        F.max(current).alias("files_now"),
        F.max(~current).alias("filed_before"),
    )
    # A window holds one row for each account that one operator used in a quarter.
    filings = Window.partitionBy("operator_id", "period")
    checked = dealt(paired, tasks, "operator_id", "period").withColumn("both", F.max("files_now").over(filings) & F.max("filed_before").over(filings)).filter("both")
    difference = (F.col("opening") - F.col("previous_closing")).cast(MONEY)
    quarter = (F.col("period") % 4 + 1).cast("smallint")
    status = (
        F.when(difference.isNull(), "unknown")
        .when(difference == 0, "carried")
        .when((quarter == 1) & (F.col("opening") == 0), "restarted")
        .otherwise("broken")
    )
    return checked.select(
        "operator_id",
        F.col("account").alias("account_code"),
        F.floor(F.col("period") / 4).cast("smallint").alias("year"),
        quarter.alias("quarter"),
        "previous_closing",
        "opening",
        difference.alias("difference"),
        status.alias("status"),
    )


def overlapping_files(balances: DataFrame) -> DataFrame:
    """Pairs of files of one quarter that hold the same statement lines, and the expense counted twice.

    Lines are the same when operator, account and both balances are; lines that
    lack one of them match nothing.  Lines held by the same files, equally
    often, are added up before files are paired: an extract that repeats a
    million lines of another file is one such group, not a million pairs.
    """
    line = ["operator_id", "account", "opening", "closing"]
    sizes = balances.groupBy(*MEMBER_KEY).agg(F.count("*").alias("rows"))
    held = balances.dropna(subset=line).groupBy(*PERIOD, *line, *MEMBER_KEY).agg(F.count("*").alias("times"))
    holders = held.groupBy(*PERIOD, *line).agg(F.sort_array(F.collect_list(F.struct(*MEMBER_KEY, "times"))).alias("holders"))
    groups = (
        holders.filter(F.size("holders") > 1)
        .groupBy(*PERIOD, "holders")
        .agg(F.count("*").alias("lines"), F.sum((F.col("closing") - F.col("opening")).cast(MONEY)).alias("amount"))
    )
    firsts = groups.select("*", F.posexplode("holders").alias("place", "first"))
    pairs = firsts.withColumn("second", F.explode(F.expr("slice(holders, place + 2, size(holders))")))
    times = F.least("first.times", "second.times")
    names = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("first", "second") for c in MEMBER_KEY]
    shared = pairs.groupBy(*PERIOD, *names).agg(
        F.sum(F.col("lines") * times).alias("shared_rows"), F.sum(F.col("amount") * times).cast(MONEY).alias("shared_amount")
    )
    for side in ("first", "second"):
        own = sizes.select(*[F.col(c).alias(f"{side}_{c}") for c in MEMBER_KEY], F.col("rows").alias(f"{side}_rows"))
        shared = shared.join(own, [f"{side}_{c}" for c in MEMBER_KEY])
    members = [f"{side}_{c}" for side in ("first", "second") for c in MEMBER_KEY]
    return shared.select(*PERIOD, *members, "first_rows", "second_rows", "shared_rows", "shared_amount")


def operator_costs(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Expenses and revenue of each operator over the four calendar quarters that end with each it filed for."""
    filed = totals.groupBy("operator_id", *PERIOD).agg(
        *[F.coalesce(F.sum(F.when(F.col("account_class") == k, F.col("leaf_total"))), F.lit(0)).alias(c) for k, c in (("4", "expenses"), ("3", "revenue"))]
    )
    year = Window.partitionBy("operator_id").orderBy(period_number(F.col("year"), F.col("quarter"))).rangeBetween(-3, 0)
    summed = filed.select(
        "operator_id",
        *PERIOD,
        F.count("*").over(year).cast("int").alias("quarters"),
        *[F.sum(c).over(year).cast(MONEY).alias(c) for c in ("expenses", "revenue")],
    )
    return summed.join(registry.select("operator_id", "category"), "operator_id", "left")


def cost_ratios(costs: DataFrame) -> DataFrame:
    """Each operator's expenses as a share of its revenue, beside that of its whole category.

    ``costs`` is read twice, so it should be stored.  Ratios are null unless
    revenue is above zero; operators without a category form one group.
    """

    def ratio() -> Column:
        return F.when(F.col("revenue") > 0, F.col("expenses").cast("double") / F.col("revenue").cast("double"))

    sums = costs.groupBy("category", *PERIOD).agg(*[F.sum(c).alias(c) for c in ("expenses", "revenue")])
    whole = sums.select(F.col("category").alias("of"), *[F.col(c).alias(f"of_{c}") for c in PERIOD], ratio().alias("category_ratio"))
    same = F.col("category").eqNullSafe(F.col("of")) & (F.col("year") == F.col("of_year")) & (F.col("quarter") == F.col("of_quarter"))
    return costs.withColumn("ratio", ratio()).join(whole, same, "left").select(
        "operator_id", *PERIOD, "category", "quarters", "expenses", "revenue", "ratio", "category_ratio"
    )


def balance_continuity_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether every account opens with the balance it closed with."""
    lines = read_table(spark, root, LEDGER_LINES)
    return balance_continuity(account_balances(lines), line_tasks(lines))


def overlapping_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Ledger files that repeat each other's lines; the ledger is parsed once."""
    balances = account_balances(read_table(spark, root, LEDGER_LINES))
    return overlapping_files(stored_rows(balances, run_folder(spark, "balances")))


def cost_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    """Expenses against revenue of every operator and category."""
    registry = load_registry(read_table(spark, root, OPERATOR_REGISTRY), numbered=False).accepted
    lines = read_table(spark, root, LEDGER_LINES)
    costs = operator_costs(leaf_account_totals(account_amounts(lines), line_tasks(lines)), registry)
    return cost_ratios(stored_rows(costs, run_folder(spark, "operator-costs")))
