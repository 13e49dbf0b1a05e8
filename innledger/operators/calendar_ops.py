"""Calendar operators: BS labels for days, BS-to-Gregorian conversion, reporting periods and
fiscal starts.

Each is a broadcast equi-join against the day-level BS table (bounded by the month table's year
range, so its size does not grow with the data) plus built-in date functions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.calendar import (
    BS_FISCAL_FIRST_MONTH,
    bs_days,
    bs_labels,
    bs_month_name,
    fiscal_start_latest,
    fiscal_start_this_july,
)


def with_bs_date(df: DataFrame, date_col: str, months: DataFrame) -> DataFrame:
    """Add BS year, month, day, month name and the labels 'd Month yyyy' and 'yyyy/mm/dd'.

    A date outside the month table gets NULLs.
    """
    cal = bs_days(months).select(
        F.col("day").alias("_bs_day_key"), "bs_year", "bs_month", "bs_day"
    )
    out = df.join(F.broadcast(cal), F.col(date_col) == F.col("_bs_day_key"), "left").drop("_bs_day_key")
    labels = bs_labels(F.col("bs_year"), F.col("bs_month"), F.col("bs_day"))
    return out.select(
        *df.columns,
        "bs_year",
        "bs_month",
        "bs_day",
        labels["bs_month_name"].alias("bs_month_name"),
        F.when(F.col("bs_year").isNotNull(), labels["bs_label"]).alias("bs_label"),
        F.when(F.col("bs_year").isNotNull(), labels["bs_slash"]).alias("bs_slash"),
    )


def bs_to_ad(
    df: DataFrame, months: DataFrame, as_of: date, y: str = "bs_year", m: str = "bs_month", d: str = "bs_day"
) -> DataFrame:
    """Convert BS (year, month, day) columns to a Gregorian `ad_date`, with an `error` column.

    error is 'invalid' when the date does not exist in the month table (or a part is NULL),
    'future' when it falls after as_of, else NULL.
    """
    mt = months.select(
        F.col("bs_year").alias("_y"), F.col("bs_month").alias("_m"), "start_date", F.col("days").alias("_len")
    )
    joined = df.join(F.broadcast(mt), (F.col(y) == F.col("_y")) & (F.col(m) == F.col("_m")), "left")
    ad = F.when(
        F.col("start_date").isNotNull() & (F.col(d) >= 1) & (F.col(d) <= F.col("_len")),
        F.date_add(F.col("start_date"), F.col(d) - 1),
    )
    return joined.select(*df.columns, ad.alias("ad_date")).withColumn(
        "error",
        F.when(F.col("ad_date").isNull(), F.lit("invalid")).when(
            F.col("ad_date") > F.lit(as_of), F.lit("future")
        ),
    )


def reporting_periods(days: DataFrame, months: DataFrame, as_of: date) -> DataFrame:
    """BS month-to-date and fiscal-year-to-date periods of each `day`, with the end frozen at as_of.

    Inside as_of's BS month (fiscal year) the period runs to as_of, otherwise to the day itself;
    both ends count. The fiscal year starts on BS month 4 day 1.
    """
    cal = F.broadcast(bs_days(months))
    fy_starts = F.broadcast(
        months.filter(F.col("bs_month") == BS_FISCAL_FIRST_MONTH).select(
            F.col("bs_year").alias("_fy"), F.col("start_date").alias("fy_start")
        )
    )

    def fiscal_year(y, m):
        return F.when(m >= BS_FISCAL_FIRST_MONTH, y).otherwise(y - 1)

    d = days.join(cal, "day", "left").withColumn("_fy_year", fiscal_year(F.col("bs_year"), F.col("bs_month")))
    asof_cal = bs_days(months).filter(F.col("day") == F.lit(as_of)).select(
        F.col("bs_year").alias("_ay"),
        F.col("bs_month").alias("_am"),
        fiscal_year(F.col("bs_year"), F.col("bs_month")).alias("_afy"),
        F.lit(True).alias("_key"),
    )
    d = d.withColumn("_key", F.lit(True)).join(F.broadcast(asof_cal), "_key", "left")
    d = d.join(fy_starts, F.col("_fy_year") == F.col("_fy"), "left")
    same_month = (F.col("bs_year") == F.col("_ay")) & (F.col("bs_month") == F.col("_am"))
    mtd_end = F.when(F.col("bs_year").isNull(), None).when(same_month, F.lit(as_of)).otherwise(F.col("day"))
    fy_end = F.when(F.col("_fy_year").isNull(), None).when(
        F.col("_fy_year") == F.col("_afy"), F.lit(as_of)
    ).otherwise(F.col("day"))
    return d.select(
        "day",
        F.col("month_start").alias("mtd_start"),
        mtd_end.alias("mtd_end"),
        (F.datediff(mtd_end, F.col("month_start")) + 1).cast("int").alias("mtd_days"),
        F.col("fy_start"),
        fy_end.alias("fy_end"),
        (F.datediff(fy_end, F.col("fy_start")) + 1).cast("int").alias("fy_days"),
        F.concat(bs_month_name(F.col("bs_month")), F.lit(" "), F.col("bs_year").cast("string"), F.lit(" (MTD)")).alias(
            "mtd_label"
        ),
        F.concat(
            F.lit("FY "), F.col("_fy_year").cast("string"), F.lit("/"), (F.col("_fy_year") + 1).cast("string")
        ).alias("fy_label"),
    )


def with_fiscal_start(df: DataFrame, date_col: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add the 17 July fiscal start under both rules: this July's start and the latest on or before."""
    day = F.col(date_col)
    return df.select(
        *df.columns,
        fiscal_start_this_july(day, site).alias("start_this_july"),
        fiscal_start_latest(day, site).alias("start_latest"),
    )
