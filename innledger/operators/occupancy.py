"""Occupancy: room nights from postings, guests in house from booked stays, checkouts, period
figures and the night-audit snapshot.

Room nights count postings, not distinct rooms, so occupancy may exceed 100%. Stays are closed
intervals: both the arrival and the departure day count.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow, Site
from innledger.functions.calendar import day_spine
from innledger.functions.expressions import day_of, is_live, midnight, night_of, pct_half_even
from innledger.operators.daily import dense, measures_from, prefix_sums, range_sums, with_previous
from innledger.operators.daybook import day_book

def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def room_capacity(rooms: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row: the number of rooms rows, or the site capacity when the table is empty."""
    n = F.count(F.lit(1))
    return rooms.agg(F.when(n == 0, F.lit(site.capacity)).otherwise(n).cast("long").alias("capacity"))


def uncancelled_stays(stays: DataFrame) -> DataFrame:
    """Booked stays whose status is neither NULL nor cancelled ('X')."""
    return stays.filter(F.col("status").isNotNull() & (F.col("status") != "X"))


def daily_occupancy(
    spark: SparkSession, bills: DataFrame, rooms: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE, daily: DataFrame | None = None,
) -> DataFrame:
    """Daily live room-charge rows, as a percent of capacity, with the previous day's counts."""
    lo = window.date_from - timedelta(days=1)
    cols = ["rc_rows", "rc_rooms"]
    daily = measures_from(spark, daily, bills, lo, window.date_to, cols, site)
    out = with_one_row(with_previous(daily, cols), room_capacity(rooms, site))
    return out.filter(F.col("day") >= F.lit(window.date_from)).select(
        "day",
        "rc_rows",
        "rc_rooms",
        "capacity",
        pct_half_even(F.col("rc_rows"), F.col("capacity")).alias("pct_rows"),
        pct_half_even(F.col("rc_rooms"), F.lit(site.capacity)).alias("pct_rooms"),
        "prev_rc_rows",
        "prev_rc_rooms",
    ).orderBy("day")


def stay_days(stays: DataFrame, lo: date, hi: date) -> DataFrame:
    """One row per uncancelled stay and day it covers within [lo, hi], both ends counting.

    The interval is clipped to the window before it is expanded, so the expansion is bounded by the
    window length; a stay with NULL departure or departure before arrival covers nothing.
    """
    arr = day_of("arrival_ts")
    dep = day_of("departure_ts")
    first = F.greatest(arr, F.lit(lo))
    last = F.least(dep, F.lit(hi))
    return (
        uncancelled_stays(stays)
        # Plain bounds on both columns, which the scan can use to skip row groups.
        .filter((F.col("departure_ts") >= midnight(lo)) & (F.col("arrival_ts") < midnight(hi + timedelta(days=1))))
        .filter(first <= last)
        .select("stay_id", "pax", F.explode(F.sequence(first, last)).alias("day"))
    )


def daily_pax(spark: SparkSession, stays: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Guests in house per day over uncancelled stays (pax NULL counts 1, 0 counts 0)."""
    per_day = stay_days(stays, window.date_from, window.date_to).groupBy("day").agg(
        F.sum(F.coalesce(F.col("pax"), F.lit(1))).cast("long").alias("pax"),
        F.count(F.lit(1)).alias("stays"),
    )
    return dense(spark, per_day, window.date_from, window.date_to, ["pax", "stays"]).orderBy("day")


def daily_checkouts(spark: SparkSession, stays: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Distinct rooms with an uncancelled stay departing each day."""
    dep = day_of("departure_ts")
    per_day = (
        uncancelled_stays(stays)
        .filter(F.col("room_id").isNotNull() & dep.between(F.lit(window.date_from), F.lit(window.date_to)))
        .select(dep.alias("day"), "room_id")
        .groupBy("day")
        .agg(F.countDistinct("room_id").alias("checkouts"))
    )
    return dense(spark, per_day, window.date_from, window.date_to, ["checkouts"]).orderBy("day")


def occupancy_to_date(
    spark: SparkSession, bills: DataFrame, months: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Month-to-date and fiscal-year-to-date room nights against site capacity, end frozen at as_of.

    Read from the day book, so the postings are scanned once and each period sum is a difference
    of two running totals.
    """
    book = day_book(spark, bills, months, window, site, ["rc_rooms"])
    mtd_av = (F.lit(site.capacity) * F.col("mtd_days")).cast("long")
    fy_av = (F.lit(site.capacity) * F.col("fy_days")).cast("long")
    return book.select(
        "day",
        F.col("mtd_rc_rooms").cast("long").alias("mtd_room_nights"),
        mtd_av.alias("mtd_available"),
        pct_half_even(F.col("mtd_rc_rooms"), mtd_av).alias("mtd_pct"),
        F.col("fy_rc_rooms").cast("long").alias("fy_room_nights"),
        fy_av.alias("fy_available"),
        pct_half_even(F.col("fy_rc_rooms"), fy_av).alias("fy_pct"),
    ).orderBy("day")


def range_occupancy(
    spark: SparkSession, bills: DataFrame, rooms: DataFrame, periods: DataFrame,
    site: Site = DEFAULT_SITE, daily: DataFrame | None = None,
) -> DataFrame:
    """Room nights, available nights and percent for arbitrary periods.

    periods has `start` (text 'yyyy-MM-dd') and `end` (date); every live RC row counts, with the
    room-table capacity. Postings are read from the first start to the last end. A missing or invalid start gives 0
    in every measure; missing_days is always 0.
    """
    p = periods.withColumn("_start", F.try_to_date(F.col("start"), "yyyy-MM-dd"))
    lo, hi = p.filter("_start <= end").agg(F.min("_start"), F.max("end")).first()
    if lo is None:  # no valid period: any day will do
        lo = hi = date(2000, 1, 1)
    daily = measures_from(spark, daily, bills, lo - timedelta(days=1), hi, ["rc_rows"], site)
    sums = prefix_sums(daily, ["rc_rows"])
    r = with_one_row(range_sums(p, "_start", "end", sums, ["rc_rows"], "occ_"), room_capacity(rooms, site))
    valid = F.col("_start").isNotNull()
    total = F.when(valid, F.col("capacity") * (F.datediff(F.col("end"), F.col("_start")) + 1)).otherwise(0)
    occupied = F.when(valid, F.col("occ_rc_rows")).otherwise(0).cast("long")
    return r.select(
        *[c for c in periods.columns if c not in ("start", "end")],
        occupied.alias("occupied_rn"),
        total.cast("long").alias("total_rn"),
        pct_half_even(occupied, total).alias("pct"),
        F.lit(0).alias("missing_days"),
    )


def rolling_periods(spark: SparkSession, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """For each day: 'mtd' from the first of its Gregorian month, and 'last30' over the last 30 days."""
    days = day_spine(spark, window.date_from, window.date_to)
    mtd = days.select("day", F.lit("mtd").alias("period"), F.trunc("day", "month").alias("_s"))
    last30 = days.select("day", F.lit("last30").alias("period"), F.date_sub("day", 29).alias("_s"))
    return mtd.unionByName(last30).select(
        "day", "period", F.date_format("_s", "yyyy-MM-dd").alias("start"), F.col("day").alias("end")
    )


def live_occupancy(rooms: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Rooms occupied now (status 0), their pax (NULL counts 1) and percent of site capacity."""
    occ = F.col("status") == 0
    agg = rooms.agg(
        F.count_if(occ).alias("rooms"),
        F.coalesce(F.sum(F.when(occ, F.coalesce(F.col("pax"), F.lit(1)))), F.lit(0)).cast("long").alias("pax"),
    )
    return agg.select("rooms", "pax", pct_half_even(F.col("rooms"), F.lit(site.capacity)).alias("pct"))


def audit_snapshot(spark: SparkSession, night_audit: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Night-audit check-ins and guests per day, and the previous day's guests and rooms.

    The audit row of a day is the earliest run whose audit_ts falls on that day. Rooms fall back
    from occupied to arrivals when occupied is NULL or 0.
    """
    lo = window.date_from - timedelta(days=1)
    first_run = (
        night_audit.withColumn("day", day_of("audit_ts"))
        .filter(F.col("day").between(F.lit(lo), F.lit(window.date_to)))
        .groupBy("day")
        .agg(F.min(F.struct("audit_ts", "arrivals", "pax", "occupied")).alias("r"))
    )
    occ = F.col("r.occupied")
    per_day = first_run.select(
        "day",
        F.coalesce(F.col("r.arrivals"), F.lit(0)).alias("checkins"),
        F.coalesce(F.col("r.pax"), F.lit(0)).alias("guests"),
        F.when(occ.isNotNull() & (occ != 0), occ)
        .when(F.col("r.arrivals").isNotNull(), F.col("r.arrivals"))
        .otherwise(0)
        .alias("rooms"),
    )
    daily = dense(spark, per_day, lo, window.date_to, ["checkins", "guests", "rooms"])
    out = with_previous(daily, ["guests", "rooms"])
    return out.filter(F.col("day") >= F.lit(window.date_from)).select(
        "day",
        F.col("checkins").cast("int").alias("checkins"),
        F.col("guests").cast("int").alias("guests"),
        F.col("prev_guests").cast("int").alias("prev_guests"),
        F.col("prev_rooms").cast("int").alias("prev_rooms"),
    ).orderBy("day")


def actual_stays(bills: DataFrame, house_room: str = "999") -> DataFrame:
    """Unbroken runs of charged nights per room and arrival day, beside the departure that was booked.

    A charge stands for the night of its posting day, or for the night before when stamped exactly
    midnight. Charges are reduced to nights before runs are looked for, so a room's window holds as many
    rows as it has nights, however often each was charged.
    """
    charges = bills.filter(is_live() & (F.col("code") == "RC") & (F.col("room_no") != "") & (F.col("room_no") != house_room))
    nights = charges.groupBy("room_no", day_of("arrival_ts").alias("arrival_date"), night_of("bill_ts").alias("night")).agg(
        F.max(day_of("departure_ts")).alias("booked")
    )
    number = F.row_number().over(Window.partitionBy("room_no", "arrival_date").orderBy("night"))
    left_on = F.date_add(F.max("night"), 1)
    return (
        nights.withColumn("run", F.date_sub("night", number))  # the same day for all nights of a run
        .groupBy("room_no", "arrival_date", "run")
        .agg(
            F.min("night").alias("first_night"), F.count("*").cast("int").alias("nights"), left_on.alias("left_on"),
            F.max("booked").alias("booked_departure"), F.datediff(left_on, F.max("booked")).alias("days_over"),
        )
        .drop("run")
    )
