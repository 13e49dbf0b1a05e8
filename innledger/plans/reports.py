"""Composite daily reports: each joins several per-day operators on the day.

A composite scans `bills` once: the day book (`daybook.day_book`) aggregates every per-day measure
in one pass and materialises one row per day with its period sums, and each part reads from it. The other inputs (stays,
rooms, audit) are reduced to per-day tables first, so every join here is between day-sized tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow, Site
from innledger.functions.calendar import bs_days, bs_month_name, day_spine
from innledger.functions.expressions import SUM_MONEY, money2, pct_half_even, whole
from innledger.operators import frontdesk, occupancy, revenue
from innledger.operators.calendar_ops import with_bs_date
from innledger.operators.daily import measures_from, with_previous
from innledger.operators.daybook import day_book
from innledger.sources.tables import HotelTables


def cash_received(
    spark: SparkSession, bills: DataFrame, months: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Daily, previous-day and BS month-to-date cash (payment mode 1, any code, no conversion).

    Month-to-date runs from the BS month start to the day, or to as_of inside as_of's BS month.
    """
    book = day_book(spark, bills, months, window, site, ["cash"])
    return book.select(
        "day",
        F.col("cash").cast(SUM_MONEY).alias("cash"),
        F.col("prev_cash").cast(SUM_MONEY).alias("prev_cash"),
        F.coalesce(F.col("mtd_cash"), F.lit(0)).cast(SUM_MONEY).alias("mtd_cash"),
    ).orderBy("day")


def daily_dashboard(
    spark: SparkSession, t: HotelTables, months: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """The operations dashboard for every day: dates, rack, arrivals, occupancy, audit, revenue and cash.

    Occupancy counts room-charge rows with a room number against the site's capacity; revenue is
    the statement's Total (the seven rounded dashboard lines); cash is whole units. The rack is the
    room table's current state, the same on every day.
    """
    book = day_book(spark, t.bills, months, window, site)
    cap = F.lit(site.capacity)
    today = sum((money2(F.col(c)) for c in revenue.DEPARTMENTS[1:]), money2(F.col(revenue.DEPARTMENTS[0])))
    yest = sum(
        (money2(F.col("prev_" + c)) for c in revenue.DEPARTMENTS[1:]), money2(F.col("prev_" + revenue.DEPARTMENTS[0]))
    )
    figures = book.select(
        "day",
        F.col("rc_rooms").alias("room_nights"),
        pct_half_even(F.col("rc_rooms"), cap).alias("occupancy_pct"),
        F.col("prev_rc_rooms").alias("prev_room_nights"),
        pct_half_even(F.col("mtd_rc_rooms"), cap * F.col("mtd_days")).alias("mtd_pct"),
        pct_half_even(F.col("fy_rc_rooms"), cap * F.col("fy_days")).alias("fy_pct"),
        today.cast(SUM_MONEY).alias("revenue_today"),
        yest.cast(SUM_MONEY).alias("revenue_yesterday"),
        whole(F.col("cash")).alias("cash"),
        whole(F.coalesce(F.col("mtd_cash"), F.lit(0))).alias("mtd_cash"),
    )
    spine = day_spine(spark, window.date_from, window.date_to)
    labels = with_bs_date(spine, "day", months).select("day", "bs_label")
    rack = frontdesk.rack_counts(t.rooms).select("occupied", "vacant", "dirty", "ooo")
    moves = frontdesk.open_movements(spark, t.stays, t.reservations, window).select("day", "arrivals")
    audit = occupancy.audit_snapshot(spark, t.night_audit, window)
    j = occupancy.with_one_row(figures, rack)
    for part in (labels, moves, audit):
        j = j.join(part, "day", "left")
    return j.select(
        "day",
        F.date_format("day", "EEEE, MMMM dd, yyyy").alias("day_label"),
        "bs_label",
        (F.col("day") == F.lit(window.as_of)).alias("is_today"),
        "occupied", "vacant", "dirty", "ooo",
        "arrivals", "room_nights", "occupancy_pct", "prev_room_nights", "mtd_pct", "fy_pct",
        "checkins", "guests", "prev_guests", "prev_rooms",
        "revenue_today", "revenue_yesterday", "cash", "mtd_cash",
    ).orderBy("day")


def occupancy_report(
    spark: SparkSession, t: HotelTables, months: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Daily occupancy report: rooms, pax, checkouts and cash for the day and the day before, with
    month- and fiscal-year-to-day figures counted against the room table (all live room-charge
    rows; a day outside the calendar gives 0 period figures)."""
    book = occupancy.with_one_row(day_book(spark, t.bills, months, window, site, ["rc_rows", "cash"]), occupancy.room_capacity(t.rooms, site))
    cap = F.col("capacity")

    def period(prefix: str, start: str):
        valid = F.col(start).isNotNull()
        rn = F.when(valid, F.col(prefix + "_to_day_rc_rows")).otherwise(0).cast("long")
        total = F.when(valid, cap * (F.datediff("day", start) + 1)).otherwise(0).cast("long")
        return rn, total

    mtd_rn, mtd_total = period("mtd", "mtd_start")
    fy_rn, fy_total = period("fy", "fy_start")
    figures = book.select(
        "day",
        F.col("rc_rows").alias("rooms"),
        F.col("prev_rc_rows").alias("prev_rooms"),
        pct_half_even(F.col("rc_rows"), cap).alias("pct"),
        F.col("cash").cast(SUM_MONEY).alias("cash"),
        F.col("prev_cash").cast(SUM_MONEY).alias("prev_cash"),
        mtd_rn.alias("mtd_rn"), mtd_total.alias("mtd_total"), pct_half_even(mtd_rn, mtd_total).alias("mtd_pct"),
        fy_rn.alias("fy_rn"), fy_total.alias("fy_total"), pct_half_even(fy_rn, fy_total).alias("fy_pct"),
    )
    wider = ReportWindow(window.date_from - timedelta(days=1), window.date_to, window.as_of)
    pax = with_previous(occupancy.daily_pax(spark, t.stays, wider).select("day", "pax"), ["pax"])
    outs = with_previous(occupancy.daily_checkouts(spark, t.stays, wider), ["checkouts"])
    j = figures.join(pax, "day", "left").join(outs, "day", "left")
    return j.select(
        "day", "rooms", "prev_rooms", "pct", "pax", "prev_pax", "checkouts", "prev_checkouts",
        "cash", "prev_cash", "mtd_rn", "mtd_total", "mtd_pct", "fy_rn", "fy_total", "fy_pct",
    ).orderBy("day")


def daily_stats(
    spark: SparkSession, t: HotelTables, window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE
) -> DataFrame:
    """The statistics page per day: current rack and live occupancy, expected movements, last
    night's audit and whole-unit revenue."""
    spine = day_spine(spark, window.date_from, window.date_to)
    rack = frontdesk.rack_counts(t.rooms)
    live = occupancy.live_occupancy(t.rooms, site).select(
        F.col("rooms").alias("inhouse_rooms"), F.col("pax").alias("inhouse_pax"), F.col("pct").alias("inhouse_pct")
    )
    moves = frontdesk.expected_movements(spark, t.stays, window)
    audit = occupancy.audit_snapshot(spark, t.night_audit, window).select("day", "prev_rooms", "prev_guests")
    rev = revenue.stats_revenue(spark, t.bills, window, site)
    j = occupancy.with_one_row(occupancy.with_one_row(spine, rack), live)
    for part in (moves, audit, rev):
        j = j.join(part, "day", "left")
    return j.select(
        "day", "occupied", "vacant", "dirty", "ooo", "inspect", "departure", "houseuse",
        "expected_arrivals", "departures", "inhouse_rooms", "inhouse_pax", "inhouse_pct",
        "prev_rooms", "prev_guests",
        "room", "plan", "food", "beverage", "spa", "laundry", "minibar", "total", "cash",
    ).orderBy("day")


def _grouped(c: Column) -> Column:
    return F.format_number(c, 0)


def daily_digest(
    spark: SparkSession, t: HotelTables, months: DataFrame, title: str = "Daily Report",
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """The morning digest for every day: occupancy, pax, checkouts, overview revenue and cash, as
    figures and as a message text with grouped whole amounts."""
    names = ["rc_rows", "ov_room", "ov_spa", "ov_restaurant", "cash"]
    d = measures_from(spark, None, t.bills, window.date_from, window.date_to, names, site)
    d = occupancy.with_one_row(d, occupancy.room_capacity(t.rooms, site))
    pax = occupancy.daily_pax(spark, t.stays, window).select("day", "pax")
    outs = occupancy.daily_checkouts(spark, t.stays, window)
    bs = with_bs_date(day_spine(spark, window.date_from, window.date_to), "day", months).select("day", "bs_label")
    j = d.join(pax, "day", "left").join(outs, "day", "left").join(bs, "day", "left")
    fig = j.select(
        "day",
        F.col("rc_rows").alias("rooms"),
        F.col("capacity").alias("total_rooms"),
        pct_half_even(F.col("rc_rows"), F.col("capacity")).alias("pct"),
        "pax",
        "checkouts",
        whole(F.col("ov_room")).alias("room_rev"),
        whole(F.col("ov_spa")).alias("spa_rev"),
        whole(F.col("ov_restaurant")).alias("fb_rev"),
        whole(F.col("ov_room") + F.col("ov_spa") + F.col("ov_restaurant")).alias("total_rev"),
        whole(F.col("cash")).alias("cash"),
        "bs_label",
    )
    message = F.concat_ws(
        "\n",
        F.concat(F.lit(title + " - "), F.date_format("day", "dd MMM yyyy"), F.lit(" ("),
                 F.coalesce(F.col("bs_label"), F.lit("")), F.lit(")")),
        F.concat(F.lit("Occupancy: "), F.col("pct").cast("string"), F.lit("% ("),
                 F.col("rooms").cast("string"), F.lit("/"), F.col("total_rooms").cast("string"), F.lit(" rooms)")),
        F.concat(F.lit("Pax: "), F.col("pax").cast("string"), F.lit("  Checkouts: "), F.col("checkouts").cast("string")),
        F.concat(F.lit("Room revenue: "), _grouped(F.col("room_rev"))),
        F.concat(F.lit("Spa revenue: "), _grouped(F.col("spa_rev"))),
        F.concat(F.lit("F&B revenue: "), _grouped(F.col("fb_rev"))),
        F.concat(F.lit("Total revenue: "), _grouped(F.col("total_rev"))),
        F.concat(F.lit("Cash received: "), _grouped(F.col("cash"))),
    )
    return fig.select(
        "day", "rooms", "total_rooms", "pct", "pax", "checkouts", "room_rev", "spa_rev", "fb_rev",
        "total_rev", "cash", message.alias("message"),
    ).orderBy("day")


def bs_month_summary(
    spark: SparkSession, bills: DataFrame, months: DataFrame,
    window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Per BS month over the whole window in one pass: room nights, occupancy, department revenue
    and cash. Months at the window's edges count only their days inside it."""
    names = ["rc_rooms", *revenue.DEPARTMENTS, "cash"]
    d = measures_from(spark, None, bills, window.date_from, window.date_to, names, site)
    cal = F.broadcast(bs_days(months).select("day", "bs_year", "bs_month"))
    j = d.join(cal, "day")
    agg = j.groupBy("bs_year", "bs_month").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("rc_rooms").cast("long").alias("room_nights"),
        *[F.sum(c).alias(c) for c in revenue.DEPARTMENTS],
        F.sum("cash").alias("cash"),
    )
    available = (F.lit(site.capacity) * F.col("days")).cast("long")
    return agg.select(
        "bs_year", "bs_month", bs_month_name(F.col("bs_month")).alias("bs_month_name"), "days", "room_nights",
        available.alias("available"), pct_half_even(F.col("room_nights"), available).alias("pct"),
        *[money2(F.col(c)).alias(c) for c in revenue.DEPARTMENTS],
        F.col("cash").cast(SUM_MONEY).alias("cash"),
    ).orderBy("bs_year", "bs_month")

