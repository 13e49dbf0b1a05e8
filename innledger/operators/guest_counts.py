"""Counts of different guests over any period, from one small summary a day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.functions.calendar import day_spine
from innledger.functions.expressions import day_of, nonblank

# 2^14 registers: counts differ from the exact ones by 0.8% on average, and take 16 KB a day at most.
LOG_REGISTERS = 14


def summarise_guests(guests: DataFrame, out: str, date_from: date, date_to: date) -> None:
    """Write a sketch of the guests in house on each day of the range to `out`, a new folder.

    A guest is known by passport number; a registration without one is a guest of its own. Arrival and
    departure day both count, and a stay that ends before it begins has no day.
    """
    person = F.coalesce(F.concat(F.lit("p"), F.upper(nonblank("passport_no"))), F.concat(F.lit("g"), F.col("guest_id").cast("string")))
    first, last = F.greatest(day_of("arrival_ts"), F.lit(date_from)), F.least(day_of("departure_ts"), F.lit(date_to))
    present = guests.select(person.alias("person"), first.alias("first"), last.alias("last"), "arrival_ts", "departure_ts").filter(
        (F.col("first") <= F.col("last")) & (day_of("arrival_ts") <= day_of("departure_ts"))
    )
    days = present.select("person", F.explode(F.sequence("first", "last")).alias("day"))
    days.groupBy("day").agg(F.hll_sketch_agg("person", LOG_REGISTERS).alias("guests")).coalesce(1).write.parquet(out)


def distinct_guests(spark: SparkSession, summaries: str, date_from: date, date_to: date, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Different guests in house during the `lengths` days that end on each day of the range.

    Reads only the daily summaries. Merging a day twice changes nothing, so two overlapping stretches of
    2^k days make up any period; each stretch is made of two of half its length. All steps work on a row a day.
    """
    first = date_from - timedelta(days=max(lengths) - 1)
    by_day = Window.orderBy("day")  # a row per day
    merged = lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))
    days = day_spine(spark, first, date_to).join(spark.read.parquet(summaries), "day", "left").withColumnRenamed("guests", "of_1")
    size = 1
    while 2 * size <= max(lengths):
        days = days.withColumn(f"of_{2 * size}", merged(F.col(f"of_{size}"), F.lag(f"of_{size}", size).over(by_day)))
        size *= 2
    periods = []
    for length in lengths:
        part = 1 << length.bit_length() - 1
        whole = merged(F.col(f"of_{part}"), F.lag(f"of_{part}", length - part).over(by_day))
        periods.append(F.struct(F.lit(length).alias("length"), F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("bigint").alias("guests")))
    counted = days.select("day", F.array(*periods).alias("periods")).filter(F.col("day") >= F.lit(date_from))
    return counted.select("day", F.inline("periods"))
