"""Daily building blocks shared by the revenue, occupancy and composite reports.

* `daily_bill_measures` scans `bills` once and computes every per-day measure the reports use in a
  single conditional aggregate (partial aggregation map-side, one shuffle by day). Catalyst prunes
  the measures a report does not select, so each report pays only for what it reads.
* `dense` left-joins a daily table onto the day spine, so empty days give zeros.
* `with_previous` adds the previous day's values with `lag` over the dense day table (one row per
  day, so the window stays small whatever the data volume, and the postings are read once).
* `prefix_sums` and `range_sums` answer "sum over [start, end]" for any number of periods with two
  equi-joins against running totals, instead of a range join of periods against days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.calendar import day_spine
from innledger.functions.expressions import amt, day_of, is_foreign, is_live, posted_between, rate_or_one

FX = "decimal(29,6)"


def _code_is(*codes: str) -> Column:
    return F.col("code").isin(*codes)


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def bill_measure_columns(site: Site = DEFAULT_SITE) -> dict[str, Column]:
    """Aggregate expressions over live, conformed postings of one day, by name."""
    foreign = is_foreign("currency", site.home_currency)
    rate = rate_or_one("fx_rate")
    rc = _code_is("RC")
    room_charge = amt("room_charge")
    plan = amt("plan_amount")
    total = amt("total")
    dash_factor = F.when(foreign, rate).otherwise(F.lit(1))
    return {
        # occupancy: room-charge postings, all rows and rows with a room number
        "rc_rows": F.count_if(rc),
        "rc_rooms": F.count_if(rc & F.col("room_no").isNotNull()),
        # dashboard policy: room charge and plan converted when foreign; other codes never
        "room": _sum_if(rc, (room_charge * dash_factor).cast(FX)),
        "meal_plan": _sum_if(rc, (plan * dash_factor).cast(FX)),
        "food": _sum_if(_code_is("RES"), total),
        "beverage": _sum_if(_code_is("BAR"), total),
        "spa": _sum_if(_code_is("SPA"), total),
        "laundry": _sum_if(_code_is("LAU"), total),
        "misc": _sum_if(_code_is("MIS"), total),
        "minibar": _sum_if(_code_is("MBAR"), total),
        # statistics policy: room charge and plan always converted
        "stats_room": _sum_if(rc, (room_charge * rate).cast(FX)),
        "stats_plan": _sum_if(rc, (plan * rate).cast(FX)),
        # overview policy: room converted when foreign; spa and restaurant always converted
        "ov_room": _sum_if(rc, ((room_charge + plan) * dash_factor).cast(FX)),
        "ov_spa": _sum_if(_code_is("SPA"), (total * rate).cast(FX)),
        "ov_restaurant": _sum_if(_code_is("RES", "BAR"), (total * rate).cast(FX)),
        "ov_room_count": F.count_if(rc),
        "ov_spa_count": F.count_if(_code_is("SPA")),
        "ov_restaurant_count": F.count_if(_code_is("RES", "BAR")),
        # cash: payment mode 1 over every code, never converted
        "cash": _sum_if(F.col("pay_mode") == 1, total),
    }


def live_bills_between(bills: DataFrame, lo: date, hi: date) -> DataFrame:
    """Live postings whose posting day lies in [lo, hi], with a `day` column."""
    return posted_between(bills, "bill_ts", lo, hi).filter(is_live("is_void")).withColumn("day", day_of("bill_ts"))


def daily_bill_measures(
    bills: DataFrame, lo: date, hi: date, measures: list[str] | None = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Per-day measures of live postings for days in [lo, hi]; only days with postings appear."""
    cols = bill_measure_columns(site)
    names = measures or list(cols)
    return live_bills_between(bills, lo, hi).groupBy("day").agg(*[cols[n].alias(n) for n in names])


def dense(spark, daily: DataFrame, lo: date, hi: date, zero_cols: list[str]) -> DataFrame:
    """Left-join a per-day table onto the day spine [lo, hi]; missing values become 0."""
    spine = day_spine(spark, lo, hi)
    joined = spine.join(daily, "day", "left")
    return joined.select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in zero_cols],
        *[c for c in daily.columns if c != "day" and c not in zero_cols],
    )


def with_previous(daily: DataFrame, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous day's value of each column (0 for the first day).

    `daily` holds one row per consecutive day (a dense spine), so the previous day is the previous
    row; the window runs over a day-sized table only, and the postings behind it are read once.
    """
    w = Window.orderBy("day")
    return daily.select(
        *daily.columns, *[F.coalesce(F.lag(c, 1).over(w), F.lit(0)).alias(prefix + c) for c in cols]
    )


def prefix_sums(daily: DataFrame, cols: list[str]) -> DataFrame:
    """Running totals of each column from the first day of the table, per day.

    Computed as a running total within each year (a window partitioned by year) plus the totals of
    earlier years, so no step runs in a single partition over all days.
    """
    yr = daily.withColumn("_yr", F.year("day"))
    w = Window.partitionBy("_yr").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    within = yr.select("day", "_yr", *[F.sum(c).over(w).alias("_in_" + c) for c in cols])
    year_totals = yr.groupBy("_yr").agg(*[F.sum(c).alias("_yt_" + c) for c in cols])
    # Totals of all earlier years: a running sum over the year totals (one row per year).
    wy = Window.orderBy("_yr").rowsBetween(Window.unboundedPreceding, -1)
    earlier = year_totals.select(
        "_yr", *[F.coalesce(F.sum("_yt_" + c).over(wy), F.lit(0)).alias("_off_" + c) for c in cols]
    )
    return within.join(F.broadcast(earlier), "_yr").select(
        "day", *[(F.col("_in_" + c) + F.col("_off_" + c)).alias("cum_" + c) for c in cols]
    )


def range_sums(
    periods: DataFrame, start: str, end: str, sums: DataFrame, cols: list[str], prefix: str = ""
) -> DataFrame:
    """Add sum over [start, end] of each column to every period row, from `prefix_sums` output.

    Days before the first day of the running totals count as 0; a NULL bound gives NULL.
    """
    at_end = sums.select(F.col("day").alias("_e"), *[F.col("cum_" + c).alias("_e_" + c) for c in cols])
    at_start = sums.select(
        F.date_add("day", 1).alias("_s"), *[F.col("cum_" + c).alias("_s_" + c) for c in cols]
    )
    out = periods.join(at_end, F.col(end) == F.col("_e"), "left").join(
        at_start, F.col(start) == F.col("_s"), "left"
    )
    return out.select(
        *periods.columns,
        *[
            F.when(
                F.col(start).isNotNull() & F.col(end).isNotNull(),
                F.coalesce(F.col("_e_" + c), F.lit(0)) - F.coalesce(F.col("_s_" + c), F.lit(0)),
            ).alias(prefix + c)
            for c in cols
        ],
    )


def measures_from(
    spark, daily: DataFrame | None, bills: DataFrame, lo: date, hi: date, names: list[str],
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Dense per-day measures for [lo, hi]: taken from a shared precomputed daily table when one is
    given (so a composite report scans `bills` once), else aggregated from `bills`."""
    if daily is not None:
        return daily.filter(F.col("day").between(F.lit(lo), F.lit(hi))).select("day", *names)
    return dense(spark, daily_bill_measures(bills, lo, hi, names, site), lo, hi, names)
