"""Calendar dimensions: the day spine, the Bikram Sambat (BS) month table and fiscal starts.

Reports run one row per day, so a dense day spine is the left side of every daily join. The BS
calendar is a caller-supplied month table (bs_year, bs_month, start_date, days); it turns per-row
date conversion into an equi-join on a small dimension whose size is fixed by its year range, which
makes broadcasting it safe at any data volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from innledger.config import DEFAULT_SITE, Site

# BS month names, month 1 to 12.
BS_MONTH_NAMES = (
    "Baisakh", "Jestha", "Ashadh", "Shrawan", "Bhadra", "Ashwin",
    "Kartik", "Mangsir", "Poush", "Magh", "Falgun", "Chaitra",
)

# Month lengths of the stand-in calendar, month 1 to 12 (month 11 gains a day in leap years).
STAND_IN_MONTH_DAYS = (31, 31, 32, 31, 31, 31, 30, 29, 30, 29, 30, 30)

# First month of the BS fiscal year.
BS_FISCAL_FIRST_MONTH = 4


def day_spine(spark: SparkSession, date_from: date, date_to: date) -> DataFrame:
    """One row per day from date_from to date_to, both included."""
    n = (date_to - date_from).days + 1
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(date_from), F.col("id").cast("int")).alias("day")
    )


def stand_in_bs_months(spark: SparkSession, first_year: int = 2040, last_year: int = 2100) -> DataFrame:
    """A synthetic BS month table, built by rule; it is not the real calendar.

    BS year Y starts on 14 April of Gregorian year Y - 57; months have STAND_IN_MONTH_DAYS days,
    month 11 one more when it holds 29 February. Month 4 therefore starts on 17 July.
    """
    lengths = F.array(*[F.lit(n) for n in STAND_IN_MONTH_DAYS])
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("bs_year"))
    g_next = F.col("bs_year") - 56
    leap = ((g_next % 4 == 0) & (g_next % 100 != 0)) | (g_next % 400 == 0)
    months = years.select(
        "bs_year",
        F.make_date(F.col("bs_year") - 57, F.lit(4), F.lit(14)).alias("year_start"),
        leap.alias("leap"),
        F.posexplode(lengths).alias("pos", "base_days"),
    )
    days = F.col("base_days") + F.when((F.col("pos") == 10) & F.col("leap"), 1).otherwise(0)
    w = Window.partitionBy("bs_year").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return (
        months.withColumn("days", days.cast("int"))
        .withColumn("offset", F.coalesce(F.sum("days").over(w), F.lit(0)))
        .select(
            "bs_year",
            (F.col("pos") + 1).cast("int").alias("bs_month"),
            F.date_add(F.col("year_start"), F.col("offset").cast("int")).alias("start_date"),
            "days",
        )
    )


def stand_in_months_covering(spark: SparkSession, lo: date, hi: date) -> DataFrame:
    """The stand-in month table restricted to the BS years that can hold a day of [lo, hi]
    (a BS year overlaps two Gregorian years) and the year before, whose month 4 starts the fiscal
    year of the earliest days; later joins see only the months they need."""
    return stand_in_bs_months(spark, lo.year + 55, hi.year + 57)


def bs_month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in BS_MONTH_NAMES]), month)


def bs_days(months: DataFrame) -> DataFrame:
    """Expand a BS month table to one row per Gregorian day with its BS date and month start."""
    return months.select(
        "bs_year",
        "bs_month",
        F.col("start_date").alias("month_start"),
        F.posexplode(
            F.sequence(F.col("start_date"), F.date_add(F.col("start_date"), F.col("days") - 1))
        ).alias("pos", "day"),
    ).select(
        "day", "bs_year", "bs_month", (F.col("pos") + 1).cast("int").alias("bs_day"), "month_start"
    )


def bs_labels(bs_year: Column, bs_month: Column, bs_day: Column) -> dict[str, Column]:
    """Display forms of a BS date: month name, 'd Month yyyy' and 'yyyy/mm/dd'."""
    name = bs_month_name(bs_month)
    return {
        "bs_month_name": name,
        "bs_label": F.concat_ws(" ", bs_day.cast("string"), name, bs_year.cast("string")),
        "bs_slash": F.concat_ws(
            "/",
            bs_year.cast("string"),
            F.lpad(bs_month.cast("string"), 2, "0"),
            F.lpad(bs_day.cast("string"), 2, "0"),
        ),
    }


def fiscal_start_this_july(day: Column, site: Site = DEFAULT_SITE) -> Column:
    """17 July of the day's year when the month is July or later, else of the previous year.

    On 1-16 July this lies after the day.
    """
    y = F.year(day) - F.when(F.month(day) >= site.fiscal_month, 0).otherwise(1)
    return F.make_date(y, F.lit(site.fiscal_month), F.lit(site.fiscal_day))


def fiscal_start_latest(day: Column, site: Site = DEFAULT_SITE) -> Column:
    """The latest 17 July on or before the day."""
    this_year = F.make_date(F.year(day), F.lit(site.fiscal_month), F.lit(site.fiscal_day))
    y = F.year(day) - F.when(day >= this_year, 0).otherwise(1)
    return F.make_date(y, F.lit(site.fiscal_month), F.lit(site.fiscal_day))


def latest_fiscal_start(as_of: date, site: Site = DEFAULT_SITE) -> date:
    """Plain-Python twin of fiscal_start_latest, for building scan filters."""
    this_year = date(as_of.year, site.fiscal_month, site.fiscal_day)
    return this_year if as_of >= this_year else date(as_of.year - 1, site.fiscal_month, site.fiscal_day)
