"""The day book: one row per reported day with every posting measure of the day, of the day
before, and summed over the day's month-to-date and fiscal-year-to-date periods.

It is built from one scan of `bills` (one conditional aggregate by day) and then only joins
day-sized tables: the running totals are looked up at each period's bounds, so a period sum is a
difference of two running totals. Composite pages read all their posting figures from this one
table instead of re-aggregating per part.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow, Site
from innledger.functions.calendar import day_spine
from innledger.operators.calendar_ops import reporting_periods
from innledger.operators.daily import daily_bill_measures, dense, prefix_sums
from innledger.session import materialize


# How far before the first reported day a fiscal-year period can start.
FISCAL_LOOKBACK = timedelta(days=370)

# The measures the composite pages read.
BOOK_MEASURES = ["rc_rows", "rc_rooms", "room", "meal_plan", "food", "beverage", "spa", "laundry", "misc", "cash"]


def day_book(
    spark: SparkSession, bills: DataFrame, months: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE, names: list[str] | None = None,
) -> DataFrame:
    """Columns: day, the reporting periods (mtd_start, mtd_end, fy_start, fy_end, ...), and per
    measure m: m (the day), prev_m (the day before), mtd_m and fy_m (over the frozen periods) and
    mtd_to_day_m and fy_to_day_m (from the period start to the day itself)."""
    names = names or BOOK_MEASURES
    lo = window.date_from - FISCAL_LOOKBACK
    hi = max(window.date_to, window.as_of)
    # Write the daily measures and their running totals (one row per day) once to the shared work
    # folder: the seven lookups below all read it, and a lost executor re-reads it instead of
    # rescanning the postings.
    dense_daily = dense(spark, daily_bill_measures(bills, lo, hi, names, site), lo, hi, names)
    ledger_days = materialize(spark, dense_daily.join(prefix_sums(dense_daily, names), "day"), "day_book")
    daily = ledger_days.select("day", *names)
    sums = ledger_days.select("day", *["cum_" + m for m in names])
    periods = reporting_periods(day_spine(spark, window.date_from, window.date_to), months, window.as_of)

    def at(tag: str, shift: int = 0) -> DataFrame:
        return sums.selectExpr(
            f"date_add(day, {shift}) AS _k_{tag}", *[f"cum_{m} AS _{tag}_{m}" for m in names]
        )

    prev = daily.selectExpr("date_add(day, 1) AS day", *[f"{m} AS prev_{m}" for m in names])
    book = (
        periods.join(daily, "day", "left")
        .join(prev, "day", "left")
        .join(at("me"), F.col("mtd_end") == F.col("_k_me"), "left")
        .join(at("ms", 1), F.col("mtd_start") == F.col("_k_ms"), "left")
        .join(at("fe"), F.col("fy_end") == F.col("_k_fe"), "left")
        .join(at("fs", 1), F.col("fy_start") == F.col("_k_fs"), "left")
        .join(at("dd"), F.col("day") == F.col("_k_dd"), "left")
    )

    def span(end_tag: str, start_tag: str, m: str, start: str, end: str) -> str:
        return (
            f"CASE WHEN {start} IS NOT NULL AND {end} IS NOT NULL "
            f"THEN coalesce(_{end_tag}_{m}, 0) - coalesce(_{start_tag}_{m}, 0) END"
        )

    # One projection call: the expressions are parsed on the JVM rather than built one by one.
    result = book.selectExpr(
        *periods.columns,
        *[f"coalesce({m}, 0) AS {m}" for m in names],
        *[f"coalesce(prev_{m}, 0) AS prev_{m}" for m in names],
        *[f"{span('me', 'ms', m, 'mtd_start', 'mtd_end')} AS mtd_{m}" for m in names],
        *[f"{span('fe', 'fs', m, 'fy_start', 'fy_end')} AS fy_{m}" for m in names],
        *[f"{span('dd', 'ms', m, 'mtd_start', 'day')} AS mtd_to_day_{m}" for m in names],
        *[f"{span('dd', 'fs', m, 'fy_start', 'day')} AS fy_to_day_{m}" for m in names],
    )
    return result
