"""General ledger: activity per account, expense classification, balances, profit and loss and
store-voucher diagnostics.

Ledger lines carry no date. A line is dated in a range when some store transaction or some journal
voucher with its voucher number is; it counts once however many match. So the dating is a semi
join against the distinct set of dated voucher numbers (an inner join would double count). For
per-period reports the key set is (voucher_no, period) and each line joins once per period it is
dated in.

The big side (`gl_lines`) is aggregated per account before it meets the chart of accounts, so the
chart join sees one row per account, not one per line.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.conform import clean_code
from innledger.functions.expressions import SUM_MONEY, amt, blank_to_empty, day_of, money2, posted_between

# Expense classes.
DIRECT, INDIRECT, OTHER = "DIRECT", "INDIRECT", "OTHER"


def dated_voucher_keys(
    store: DataFrame, journal: DataFrame | None, lo: date, hi: date,
    period: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Distinct (voucher_no, period) of vouchers dated in [lo, hi] by a store transaction or, when
    `journal` is given, a journal voucher. `period(day)` names the period of a dating day; by
    default every key falls in one period, lo."""
    def keys(df: DataFrame, ts: str) -> DataFrame:
        p = period(day_of(ts)) if period else F.lit(lo)
        return posted_between(df, ts, lo, hi).filter(F.col("voucher_no").isNotNull()).select(
            "voucher_no", p.alias("period")
        )

    out = keys(store, "txn_ts")
    if journal is not None:
        out = out.unionByName(keys(journal, "entry_ts"))
    return out.distinct()


def _side_sums(prefix: str = "") -> list[Column]:
    return [
        F.sum(F.when(F.col("side") == "DR", amt("amount"))).alias(prefix + "debits"),
        F.sum(F.when(F.col("side") == "CR", amt("amount"))).alias(prefix + "credits"),
        F.count(F.lit(1)).alias(prefix + "lines"),
    ]


def account_activity_by_period(gl_lines: DataFrame, accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Debits, credits and net per (period, income or expense account) of the dated lines."""
    per_account = (
        gl_lines.join(keys, "voucher_no")
        .groupBy("period", "account_code")
        .agg(*_side_sums())
    )
    chart = accounts.filter(F.col("type").isin("I", "E")).select(
        F.col("code").alias("account_code"), "code", "name", "parent_code", "type", "level"
    )
    j = per_account.join(chart, "account_code")
    debits = F.coalesce(F.col("debits"), F.lit(0))
    credits = F.coalesce(F.col("credits"), F.lit(0))
    net = F.when(F.col("type") == "I", credits - debits).otherwise(debits - credits)
    return j.select(
        "period",
        "code",
        "name",
        blank_to_empty("parent_code").alias("parent_code"),
        "type",
        F.coalesce(F.col("level"), F.lit(0)).alias("level"),
        money2(debits).alias("debits"),
        money2(credits).alias("credits"),
        money2(net).alias("net"),
    )


def gl_activity(
    gl_lines: DataFrame, accounts: DataFrame, store: DataFrame, journal: DataFrame, lo: date, hi: date
) -> DataFrame:
    """Debits, credits and net per income or expense account for lines dated in [lo, hi].

    Net is credits - debits for income and debits - credits for expense.
    """
    keys = dated_voucher_keys(store, journal, lo, hi)
    return account_activity_by_period(gl_lines, accounts, keys).drop("period").orderBy("code")


def expense_tree(accounts: DataFrame) -> DataFrame:
    """Every expense account with name, parent ('' when NULL) and level (0 when NULL), by code."""
    return accounts.filter(F.col("type") == "E").select(
        "code",
        "name",
        blank_to_empty("parent_code").alias("parent_code"),
        F.coalesce(F.col("level"), F.lit(0)).alias("level"),
    ).orderBy("code")


def expense_categories(accounts: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Class of every expense account by its nearest marked ancestor.

    The walk starts at the account's parent and follows parents through expense accounts only:
    a missing or blank parent (or a parent that is not an expense account) gives OTHER, the indirect
    root INDIRECT and the direct root DIRECT. After `max_tree_depth` steps the class is OTHER,
    which also ends cycles.

    The chart of accounts is a bounded dimension, so its parent links are folded into one map
    (one row, broadcast to every task) and each account walks it in a single projection with a
    fixed number of lookups; no per-step join or shuffle.
    """
    expense = accounts.filter(F.col("type") == "E")
    links = expense.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("code"), blank_to_empty("parent_code")))).alias("_links")
    )
    start = F.struct(F.col("code").alias("cur"), F.lit(None).cast("string").alias("cat"))

    def step(acc, _):
        parent = F.coalesce(F.try_element_at(F.col("_links"), acc["cur"]), F.lit(""))
        found = (
            F.when(parent == "", F.lit(OTHER))
            .when(parent == site.indirect_root, F.lit(INDIRECT))
            .when(parent == site.direct_root, F.lit(DIRECT))
        )
        return F.when(acc["cat"].isNull(), F.struct(parent.alias("cur"), found.alias("cat"))).otherwise(acc)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(site.max_tree_depth)), start, step)
    j = expense.select("code").withColumn("_one", F.lit(1)).join(
        F.broadcast(links.withColumn("_one", F.lit(1))), "_one"
    )
    return j.select("code", F.coalesce(walked["cat"], F.lit(OTHER)).alias("category"))


def classify_expenses(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Expense accounts of an activity table with non-zero net, tagged DIRECT, INDIRECT or OTHER."""
    cols = [c for c in ("period",) if c in activity.columns]
    exp = activity.filter((F.col("type") == "E") & (F.col("net") != 0))
    return exp.join(categories, "code", "left").select(
        *cols, "code", "name", "net", F.coalesce(F.col("category"), F.lit(OTHER)).alias("category")
    )


def income_split(activity: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Income accounts' net, flagged when reported below the operating line."""
    cols = [c for c in ("period",) if c in activity.columns]
    return activity.filter(F.col("type") == "I").select(
        *cols, "code", "name", "net", F.col("code").isin(*site.below_line).alias("is_below_line")
    )


def payroll_by_department(payroll: DataFrame | None, lo: date, hi: date, spark: SparkSession | None = None) -> DataFrame:
    """Payroll per department (NULL gives 'Unknown') over [lo, hi], with a TOTAL row.

    payroll has (department, pay_ts, amount); a property without a payroll table passes None and
    gets a single TOTAL row of 0.
    """
    if payroll is None:
        if spark is None:
            raise ValueError("spark is required when there is no payroll table")
        return spark.createDataFrame([("TOTAL", 0)], "department string, amount int").select(
            "department", F.col("amount").cast(SUM_MONEY).alias("amount")
        )
    rows = posted_between(payroll, "pay_ts", lo, hi).withColumn(
        "department", F.coalesce(F.col("department"), F.lit("Unknown"))
    )
    per = rows.groupBy("department").agg(F.sum(amt("amount")).cast(SUM_MONEY).alias("amount"))
    total = rows.agg(F.coalesce(F.sum(amt("amount")), F.lit(0)).cast(SUM_MONEY).alias("amount")).select(
        F.lit("TOTAL").alias("department"), "amount"
    )
    return per.unionByName(total)


def profit_and_loss_by_period(
    activity: DataFrame, categories: DataFrame, payroll_total: DataFrame, bill_revenue: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Profit and loss per period from ledger activity, expense classes, payroll and bill revenue.

    payroll_total and bill_revenue have (period, amount); a period missing from one counts 0.
    Net profit is all ledger income (below the line included) less all ledger expenses (OTHER
    included) less payroll. Bill revenue is informational. Income and the three expense classes
    come from one conditional aggregate over the classified activity.
    """
    classified = activity.join(categories, "code", "left")
    income = F.col("type") == "I"
    below = F.col("code").isin(*site.below_line)
    expense = (F.col("type") == "E") & (F.col("net") != 0)
    category = F.coalesce(F.col("category"), F.lit(OTHER))

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("net")))

    ledger_totals = classified.groupBy("period").agg(
        total(income).alias("gl_revenue"),
        total(income & ~below).alias("operational_income"),
        total(income & below).alias("below_line_income"),
        total(expense & (category == DIRECT)).alias("direct"),
        total(expense & (category == INDIRECT)).alias("indirect"),
        total(expense & (category == OTHER)).alias("other_expenses"),
    )
    j = ledger_totals.join(payroll_total.withColumnRenamed("amount", "payroll"), "period", "full").join(
        bill_revenue.withColumnRenamed("amount", "bill_revenue"), "period", "full"
    )

    def m(c: str) -> Column:
        return money2(F.coalesce(F.col(c), F.lit(0)))

    total_exp = m("direct") + m("indirect") + m("other_expenses") + m("payroll")
    return j.select(
        "period",
        m("gl_revenue").alias("gl_revenue"),
        m("operational_income").alias("operational_income"),
        m("below_line_income").alias("below_line_income"),
        m("direct").alias("direct"),
        m("indirect").alias("indirect"),
        m("other_expenses").alias("other_expenses"),
        m("payroll").alias("payroll"),
        total_exp.cast(SUM_MONEY).alias("total_expenses"),
        (m("gl_revenue") - total_exp).cast(SUM_MONEY).alias("net_profit"),
        m("bill_revenue").alias("bill_revenue"),
    )


def account_balance(gl_lines: DataFrame, accounts: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """All-time debits, credits, DR - CR and line count per account, every line counting.

    Every account appears (an unused one with zeros); a line with an unknown code appears nowhere.
    codes restricts the result to some accounts.
    """
    per = gl_lines.groupBy(F.col("account_code").alias("code")).agg(*_side_sums())
    chart = accounts if codes is None else accounts.filter(F.col("code").isin(*codes))
    j = chart.select("code", "name", "type").join(per, "code", "left")
    d = F.coalesce(F.col("debits"), F.lit(0))
    c = F.coalesce(F.col("credits"), F.lit(0))
    return j.select(
        "code", "name", "type",
        d.cast(SUM_MONEY).alias("debits"),
        c.cast(SUM_MONEY).alias("credits"),
        (d - c).cast(SUM_MONEY).alias("balance"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
    ).orderBy("code")


def cash_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose name contains 'cash' in any case."""
    return accounts.filter(F.upper(F.col("name")).contains("CASH"))


def cash_account_balances(
    gl_lines: DataFrame, accounts: DataFrame, store: DataFrame, journal: DataFrame, fy_start: date, as_of: date
) -> DataFrame:
    """Opening balance, all-time and fiscal-year movement and balance of every cash-named account.

    One pass over the cash accounts' lines: a left join to the distinct dated voucher keys flags
    the lines of the fiscal year, and one conditional aggregate gives both sets of figures.
    """
    cash = cash_accounts(accounts)
    keys = dated_voucher_keys(store, journal, fy_start, as_of).select("voucher_no", F.lit(True).alias("_fy"))
    lines = gl_lines.join(cash.select(F.col("code").alias("account_code")), "account_code", "left_semi")
    flagged = lines.join(keys, "voucher_no", "left")
    fy = F.coalesce(F.col("_fy"), F.lit(False))
    per = flagged.groupBy(F.col("account_code").alias("code")).agg(
        F.sum(F.when(F.col("side") == "DR", amt("amount"))).alias("all_debits"),
        F.sum(F.when(F.col("side") == "CR", amt("amount"))).alias("all_credits"),
        F.count(F.lit(1)).alias("all_lines"),
        F.sum(F.when(fy & (F.col("side") == "DR"), amt("amount"))).alias("fy_debits"),
        F.sum(F.when(fy & (F.col("side") == "CR"), amt("amount"))).alias("fy_credits"),
        F.count_if(fy).alias("fy_lines"),
    )
    j = cash.join(per, "code", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    opening = F.when(F.col("opening_side") == "CR", -amt("opening_balance")).otherwise(amt("opening_balance"))
    all_mv = z("all_debits") - z("all_credits")
    fy_mv = z("fy_debits") - z("fy_credits")
    return j.select(
        "code",
        "name",
        blank_to_empty("parent_code").alias("parent_code"),
        money2(opening).alias("opening"),
        money2(z("all_debits")).alias("all_debits"),
        money2(z("all_credits")).alias("all_credits"),
        money2(all_mv).alias("all_movement"),
        z("all_lines").cast("long").alias("all_lines"),
        money2(z("fy_debits")).alias("fy_debits"),
        money2(z("fy_credits")).alias("fy_credits"),
        money2(fy_mv).alias("fy_movement"),
        z("fy_lines").cast("long").alias("fy_lines"),
        money2(opening + all_mv).alias("balance_all"),
        money2(opening + fy_mv).alias("balance_fy"),
    ).orderBy("code")


def sub_accounts(accounts: DataFrame, parent: str) -> DataFrame:
    """Direct children of an account, by code."""
    key = parent.strip().upper()
    return accounts.filter(F.col("parent_code") == F.lit(key)).select(
        "code", "name", "parent_code", "type"
    ).orderBy("code")


def cash_parent_totals(spark: SparkSession, balances: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    """Cash balances summed per parent account, beside an expected figure when one is supplied."""
    per = balances.groupBy("parent_code").agg(
        F.count(F.lit(1)).alias("children"),
        F.sum("balance_all").cast(SUM_MONEY).alias("sum_balance_all"),
        F.sum("balance_fy").cast(SUM_MONEY).alias("sum_balance_fy"),
    )
    exp_rows = [(k, str(v)) for k, v in (expected or {}).items()]
    exp = spark.createDataFrame(exp_rows, "parent_code string, expected string").select(
        "parent_code", F.col("expected").cast(SUM_MONEY).alias("expected")
    )
    j = per.join(F.broadcast(exp), "parent_code", "left")
    return j.select(
        "parent_code", "children", "sum_balance_all", "sum_balance_fy", "expected",
        (F.col("sum_balance_all") - F.col("expected")).cast(SUM_MONEY).alias("difference"),
    ).orderBy("parent_code")


def transactions_by_ref(store: DataFrame, lo: date, hi: date) -> DataFrame:
    """Store transactions per reference type over [lo, hi]: rows, amount, and those with a voucher."""
    rows = posted_between(store, "txn_ts", lo, hi)
    has_v = F.col("voucher_no").isNotNull()
    return rows.groupBy("ref").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amt("amount")).cast(SUM_MONEY).alias("amount"),
        F.count_if(has_v).alias("with_voucher"),
        F.coalesce(F.sum(F.when(has_v, amt("amount"))), F.lit(0)).cast(SUM_MONEY).alias("amount_with_voucher"),
    ).orderBy("ref")


def gl_by_account_type(gl_lines: DataFrame, accounts: DataFrame, store: DataFrame, lo: date, hi: date) -> DataFrame:
    """Distinct vouchers, lines, debits and credits per account type, for lines dated by store
    transactions only."""
    keys = dated_voucher_keys(store, None, lo, hi).select("voucher_no")
    lines = gl_lines.join(keys, "voucher_no", "left_semi")
    chart = accounts.select(F.col("code").alias("account_code"), "type")
    j = lines.join(chart, "account_code")
    return j.groupBy("type").agg(
        F.countDistinct("voucher_no").alias("vouchers"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("side") == "DR", amt("amount"))), F.lit(0)).cast(SUM_MONEY).alias("debits"),
        F.coalesce(F.sum(F.when(F.col("side") == "CR", amt("amount"))), F.lit(0)).cast(SUM_MONEY).alias("credits"),
    ).orderBy("type")


def voucher_prefixes(gl_lines: DataFrame, store: DataFrame, lo: date, hi: date) -> DataFrame:
    """Distinct vouchers and lines per three-character voucher prefix, for lines dated by store
    transactions."""
    keys = dated_voucher_keys(store, None, lo, hi).select("voucher_no")
    lines = gl_lines.join(keys, "voucher_no", "left_semi")
    return lines.groupBy(F.substring("voucher_no", 1, 3).alias("prefix")).agg(
        F.countDistinct("voucher_no").alias("vouchers"), F.count(F.lit(1)).alias("lines")
    ).orderBy("prefix")


def voucher_sample(gl_lines_raw: DataFrame, prefix: str = "Iss", n: int = 5) -> DataFrame:
    """A few ledger lines, as stored, whose trimmed voucher number starts with prefix (any case)."""
    return gl_lines_raw.filter(clean_code("voucher_no").startswith(prefix.strip().upper())).select(
        "voucher_no", "account_code", "side", "amount"
    ).limit(n)
