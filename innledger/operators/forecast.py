"""Forecasts of rooms sold, with past forecasts beside what really happened."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.calendar import day_spine
from innledger.operators.daily import daily_bill_measures, dense
from innledger.session import materialize

# A day is expected to sell what the same weekday sold on average over so many weeks.
WEEKS = 8
# Days whose errors show how far off such a forecast may be, and the share of them that the range covers.
ERROR_DAYS = 182
COVERED = 0.9


def room_forecast(
    spark: SparkSession, bills: DataFrame, as_of: date, past_issues: int = 26, horizon: int = 7, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Rooms sold on each of the `horizon` (up to 7) days after an issue: rooms, low, high and actual.

    Forecasts are issued on `as_of` and on the same weekday of the `past_issues` weeks before it. A
    forecast only uses days up to its issue, so the past ones show how good the latest is: `actual` is
    NULL for days after `as_of`. The postings are read once; all later steps work on a row per day.
    """
    if not 1 <= horizon <= 7:
        raise ValueError("a forecast reaches 1 to 7 days ahead")
    first_issue = as_of - timedelta(days=7 * past_issues)
    first = first_issue - timedelta(days=ERROR_DAYS + 7 * WEEKS)
    sold = dense(spark, daily_bill_measures(bills, first, as_of, ["rc_rooms"], site), first, as_of, ["rc_rooms"])
    sold = materialize(spark, sold.withColumnRenamed("rc_rooms", "sold"), "rooms-sold")

    weeks = F.explode(F.sequence(F.lit(1), F.lit(WEEKS)))
    later = sold.select("sold", weeks.alias("week"), "day").select(F.date_add("day", 7 * F.col("week")).alias("day"), "sold")
    expected = later.groupBy("day").agg(F.avg("sold").alias("rooms"), F.count("*").alias("weeks")).filter(F.col("weeks") == WEEKS)
    forecasts = materialize(spark, expected.join(sold, "day", "left").select("day", "rooms", F.col("sold").alias("actual")), "rooms-expected")

    issues = day_spine(spark, first_issue, as_of).filter(F.pmod(F.datediff(F.lit(as_of), "day"), F.lit(7)) == 0).select(F.col("day").alias("issued"))
    known = issues.select("issued", F.explode(F.sequence(F.date_sub("issued", ERROR_DAYS - 1), "issued")).alias("day"))
    error = F.percentile(F.abs(F.col("actual") - F.col("rooms")), COVERED)
    errors = known.join(forecasts, "day").groupBy("issued").agg(error.alias("error"))
    ahead = issues.select("issued", F.explode(F.sequence(F.date_add("issued", 1), F.date_add("issued", horizon))).alias("day"))
    return ahead.join(forecasts, "day").join(errors, "issued").select(
        "issued", "day", "rooms", F.greatest(F.col("rooms") - F.col("error"), F.lit(0.0)).alias("low"), (F.col("rooms") + F.col("error")).alias("high"),
        F.col("actual").cast("bigint").alias("actual"),
    ).orderBy("issued", "day")
