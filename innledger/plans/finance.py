"""Finance reports built from the ledger operators: profit and loss (for one range or for every
fiscal year at once), the cash-accounts page and the ledger diagnostics page.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.calendar import fiscal_start_latest, latest_fiscal_start
from innledger.functions.expressions import SUM_MONEY, amt, day_of, posted_between
from innledger.operators import ledger
from innledger.operators.revenue import revenue_by_code_periods, revenue_by_department
from innledger.sources.tables import HotelTables

PNL_COLUMNS = [
    "gl_revenue", "operational_income", "below_line_income", "direct", "indirect", "other_expenses",
    "payroll", "total_expenses", "net_profit", "bill_revenue",
]


def payroll_totals(
    spark: SparkSession, payroll: DataFrame | None, lo: date, hi: date,
    period: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Payroll total per period over [lo, hi]; empty when the property keeps no payroll table."""
    if payroll is None:
        return spark.createDataFrame([], "period date, amount decimal(38,2)")
    rows = posted_between(payroll, "pay_ts", lo, hi)
    p = period(day_of("pay_ts")) if period else F.lit(lo)
    return rows.groupBy(p.alias("period")).agg(F.sum(amt("amount")).cast(SUM_MONEY).alias("amount"))


def _pnl_parts(
    spark: SparkSession, t: HotelTables, lo: date, hi: date, period, site: Site
) -> DataFrame:
    keys = ledger.dated_voucher_keys(t.store_transactions, t.journal_vouchers, lo, hi, period)
    activity = ledger.account_activity_by_period(t.gl_lines, t.accounts, keys)
    categories = ledger.expense_categories(t.accounts, site)
    bill_rev = revenue_by_department(revenue_by_code_periods(t.bills, lo, hi, period, site)).select(
        "period", F.col("total").alias("amount")
    )
    pay = payroll_totals(spark, t.optional("payroll"), lo, hi, period)
    return ledger.profit_and_loss_by_period(activity, categories, pay, bill_rev, site)


def profit_and_loss(
    spark: SparkSession, t: HotelTables, as_of: date, date_from: date | None = None,
    date_to: date | None = None, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """One-row profit and loss over [date_from, date_to]; by default the latest 17 July on or
    before as_of, to as_of."""
    lo = date_from or latest_fiscal_start(as_of, site)
    hi = date_to or as_of
    parts = _pnl_parts(spark, t, lo, hi, None, site)
    frame = spark.range(1).select(F.lit(lo).alias("date_from"), F.lit(hi).alias("date_to"))
    j = frame.join(parts, F.col("date_from") == F.col("period"), "left")
    return j.select(
        "date_from", "date_to",
        *[F.coalesce(F.col(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in PNL_COLUMNS],
    )


def fiscal_years(spark: SparkSession, lo: date, hi: date, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every 17 July fiscal year holding a day of [lo, hi], with its range clipped to [lo, hi]."""
    rows = []
    start = latest_fiscal_start(lo, site)
    while start <= hi:
        nxt = date(start.year + 1, start.month, start.day)
        rows.append((start, max(start, lo), min(nxt - timedelta(days=1), hi)))
        start = nxt
    return spark.createDataFrame(rows, "fy_start date, date_from date, date_to date")


def fiscal_year_profit_and_loss(
    spark: SparkSession, t: HotelTables, lo: date, hi: date, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Profit and loss for every fiscal year in [lo, hi] in one pass over the ledger.

    Each dated voucher is keyed by the fiscal year of its dating day, so a line dated in two
    years counts in both, exactly as two separate year reports would count it.
    """
    parts = _pnl_parts(spark, t, lo, hi, lambda d: fiscal_start_latest(d, site), site)
    years = fiscal_years(spark, lo, hi, site)
    j = years.join(parts, F.col("fy_start") == F.col("period"), "left")
    return j.select(
        "fy_start", "date_from", "date_to",
        *[F.coalesce(F.col(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in PNL_COLUMNS],
    ).orderBy("fy_start")


def cash_account_report(
    spark: SparkSession, t: HotelTables, as_of: date, site: Site = DEFAULT_SITE
) -> DataFrame:
    """The cash-accounts page as one long table: section 'balance' (every cash-named account),
    'sub_account' (direct children of the main cash account) and 'parent_total' (balances per
    parent beside the expected figure)."""
    fy = latest_fiscal_start(as_of, site)
    balances = ledger.cash_account_balances(
        t.gl_lines, t.accounts, t.store_transactions, t.journal_vouchers, fy, as_of
    )
    subs = ledger.sub_accounts(t.accounts, site.main_cash_account)
    totals = ledger.cash_parent_totals(spark, balances, site.expected_cash)
    b = balances.select(
        F.lit("balance").alias("section"), "code", "name", "parent_code",
        F.col("balance_all").alias("amount_all"), F.col("balance_fy").alias("amount_fy"),
        F.lit(None).cast(SUM_MONEY).alias("expected"), F.col("all_lines").alias("count"),
    )
    s = subs.join(balances.select("code", "balance_all", "balance_fy"), "code", "left").select(
        F.lit("sub_account").alias("section"), "code", "name", "parent_code",
        F.col("balance_all").alias("amount_all"), F.col("balance_fy").alias("amount_fy"),
        F.lit(None).cast(SUM_MONEY).alias("expected"), F.lit(None).cast("long").alias("count"),
    )
    p = totals.select(
        F.lit("parent_total").alias("section"), F.col("parent_code").alias("code"),
        F.lit("").alias("name"), F.col("parent_code"),
        F.col("sum_balance_all").alias("amount_all"), F.col("sum_balance_fy").alias("amount_fy"),
        "expected", F.col("children").alias("count"),
    )
    return b.unionByName(s).unionByName(p).orderBy("section", "code")


def ledger_diagnostics(
    t: HotelTables, lo: date, hi: date, prefix: str = "Iss", n: int = 5
) -> DataFrame:
    """The ledger diagnostics page as one long table: store transactions by reference, dated lines
    by account type and by voucher prefix, and a sample of lines with a voucher prefix."""
    refs = ledger.transactions_by_ref(t.store_transactions, lo, hi).select(
        F.lit("by_ref").alias("section"), F.col("ref").alias("key"), F.col("rows").alias("count"),
        F.col("with_voucher").alias("count2"), F.col("amount").alias("amount"),
        F.col("amount_with_voucher").alias("amount2"),
    )
    types = ledger.gl_by_account_type(t.gl_lines, t.accounts, t.store_transactions, lo, hi).select(
        F.lit("by_account_type").alias("section"), F.col("type").alias("key"),
        F.col("lines").alias("count"), F.col("vouchers").alias("count2"),
        F.col("debits").alias("amount"), F.col("credits").alias("amount2"),
    )
    prefixes = ledger.voucher_prefixes(t.gl_lines, t.store_transactions, lo, hi).select(
        F.lit("by_prefix").alias("section"), F.col("prefix").alias("key"),
        F.col("lines").alias("count"), F.col("vouchers").alias("count2"),
        F.lit(None).cast(SUM_MONEY).alias("amount"), F.lit(None).cast(SUM_MONEY).alias("amount2"),
    )
    sample = ledger.voucher_sample(t.raw("gl_lines"), prefix, n).select(
        F.lit("sample").alias("section"),
        F.concat_ws(" ", "voucher_no", "account_code", "side").alias("key"),
        F.lit(None).cast("long").alias("count"), F.lit(None).cast("long").alias("count2"),
        F.col("amount").cast(SUM_MONEY).alias("amount"), F.lit(None).cast(SUM_MONEY).alias("amount2"),
    )
    return refs.unionByName(types).unionByName(prefixes).unionByName(sample)
