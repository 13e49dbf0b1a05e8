"""Front desk: rack counts, room grid and rack, guests in house, reservations and daily movements.

Room lists fan out on purpose: a room with two matching guests shows twice. Per-room picks (the
latest stay covering a day, the largest posted guest name) are aggregates of structs, so they
combine map-side and never gather a room's rows in one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_WINDOW, ReportWindow
from innledger.functions.expressions import (
    GRID_GROUP_ORDER,
    RACK_COLUMNS,
    amt,
    blank_to_empty,
    day_of,
    is_live,
    label_map,
    nonblank,
    posted_between,
    status_group,
    status_label,
)
from innledger.operators.daily import dense
from innledger.operators.occupancy import uncancelled_stays


def rack_counts(rooms: DataFrame) -> DataFrame:
    """Rooms per housekeeping status group; NULL or unknown status counts in no column."""
    return rooms.agg(
        *[F.count_if(F.col("status").isin(*codes)).alias(name) for name, codes in RACK_COLUMNS.items()]
    )


def room_grid(rooms: DataFrame, guests: DataFrame, as_of: date) -> DataFrame:
    """Each room with status label and group, and each guest due to leave on or after as_of.

    NULL status reads as 1 (Vacant); an unknown code is Unknown in group vacant. The gone flag is
    ignored. A room with no such guest gives one row with NULL guest fields.
    """
    due = guests.filter(day_of("departure_ts") >= F.lit(as_of)).select(
        F.col("room_no").alias("_g_room"), "guest_id", F.col("name").alias("_g_name"),
        day_of("departure_ts").alias("_g_dep"),
    )
    j = rooms.join(due, F.col("room_no") == F.col("_g_room"), "left")
    status = F.coalesce(F.col("status"), F.lit(1))
    return j.select(
        "room_no",
        "guest_id",
        status.alias("status"),
        status_label(status).alias("status_label"),
        status_group(status).alias("status_group"),
        blank_to_empty("_g_name").alias("guest_name"),
        F.when(F.col("guest_id").isNotNull(), F.date_format("_g_dep", "MMM dd")).otherwise(F.lit("")).alias("checkout"),
    ).orderBy("room_no", "guest_id")


def room_grid_summary(grid: DataFrame) -> DataFrame:
    """Room-grid rows per status group, empty groups omitted, with the group's legend position."""
    order = F.array(*[F.lit(g) for g in GRID_GROUP_ORDER])
    return grid.groupBy("status_group").agg(F.count(F.lit(1)).alias("rows")).select(
        "status_group", "rows", F.array_position(order, F.col("status_group")).cast("int").alias("position")
    ).orderBy("position")


def room_rack(
    rooms: DataFrame, guests: DataFrame, stays: DataFrame, reservations: DataFrame, bills: DataFrame, as_of: date
) -> DataFrame:
    """Every room with status, stay details and the best-known guest name for as_of.

    Guest name: the in-house guest's name (is_gone false); else the booking name of the latest
    uncancelled stay on the room covering as_of (ties to the higher stay_id); else the largest guest
    name on the room's live room-charge postings of as_of.
    """
    in_house = guests.filter(F.col("is_gone") == F.lit(False)).select(
        F.col("room_no").alias("_g_room"), "guest_id", F.col("name").alias("_g_name"),
        F.col("nationality").alias("_g_nat"),
    )
    covering = (
        uncancelled_stays(stays)
        .filter(
            F.col("room_id").isNotNull()
            & (day_of("arrival_ts") <= F.lit(as_of))
            & (day_of("departure_ts") >= F.lit(as_of))
        )
        .join(reservations.select("reservation_id", F.col("name").alias("_r_name")), "reservation_id")
        .groupBy(F.col("room_id").alias("_s_room"))
        .agg(F.max(F.struct("arrival_ts", "stay_id", "_r_name")).alias("_latest"))
        .select("_s_room", F.col("_latest._r_name").alias("_r_name"))
    )
    posted = (
        posted_between(bills, "bill_ts", as_of, as_of)
        .filter((F.col("code") == "RC") & is_live("is_void"))
        .groupBy(F.col("room_no").alias("_b_room"))
        .agg(F.max("guest_name").alias("_b_name"))
    )
    j = (
        rooms.join(in_house, F.col("room_no") == F.col("_g_room"), "left")
        .join(covering, F.col("room_id") == F.col("_s_room"), "left")
        .join(posted, F.col("room_no") == F.col("_b_room"), "left")
    )
    return j.select(
        "room_no",
        "guest_id",
        "status",
        status_label(F.col("status"), "Vacant").alias("status_label"),
        "occupancy_type",
        day_of("arrival_ts").alias("arrival_date"),
        day_of("departure_ts").alias("departure_date"),
        F.coalesce(F.col("pax"), F.lit(0)).alias("pax"),
        amt("rate").alias("rate"),
        "floor",
        F.coalesce(F.col("_g_name"), F.col("_r_name"), F.col("_b_name"), F.lit("")).alias("guest_name"),
        blank_to_empty("_g_nat").alias("nationality"),
    ).orderBy("room_no", "guest_id")


def inhouse_guests(guests: DataFrame, rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Guests not gone whose non-blank room has status 0, with stay, booking and balance details."""
    occupied = rooms.filter(F.col("status") == 0).select(F.col("room_no").alias("_o_room"))
    g = guests.filter(
        (F.col("is_gone") == F.lit(False)) & F.col("room_no").isNotNull() & (F.col("room_no") != "")
    ).join(occupied, F.col("room_no") == F.col("_o_room"), "left_semi")
    r = reservations.select(
        "reservation_id", F.col("source").alias("_src"), F.col("plan").alias("_plan"), F.col("agent").alias("_agent")
    )
    j = g.join(r, "reservation_id", "left")
    pax = F.when(F.col("pax").isNull() | (F.col("pax") == 0), F.lit(1)).otherwise(F.col("pax"))
    return j.select(
        "guest_id",
        "room_no",
        blank_to_empty("name").alias("name"),
        day_of("arrival_ts").alias("arrival_date"),
        day_of("departure_ts").alias("departure_date"),
        pax.alias("pax"),
        blank_to_empty("passport_no").alias("passport_no"),
        F.coalesce(nonblank("nationality"), nonblank("country"), F.lit("")).alias("nationality"),
        amt("balance").alias("balance"),
        blank_to_empty("_src").alias("source"),
        blank_to_empty("_plan").alias("plan"),
        blank_to_empty("_agent").alias("agent"),
    ).orderBy("room_no", "guest_id")


def reservation_list(
    stays: DataFrame, reservations: DataFrame, rooms: DataFrame, mode: str, as_of: date, days: int = 30
) -> DataFrame:
    """Uncancelled booked stays for a date mode, with booking details, room, nights and state.

    Modes: 'today' arrives on as_of; 'upcoming' arrives on or after as_of; 'inhouse' covers as_of;
    anything else arrives on or after as_of - days.
    """
    arr = day_of("arrival_ts")
    dep = day_of("departure_ts")
    d = F.lit(as_of)
    if mode == "today":
        cond = arr == d
    elif mode == "upcoming":
        cond = arr >= d
    elif mode == "inhouse":
        cond = (arr <= d) & (dep >= d)
    else:
        cond = arr >= F.lit(as_of - timedelta(days=days))
    s = uncancelled_stays(stays).filter(cond)
    r = reservations.select(
        "reservation_id", *[F.col(c).alias("_r_" + c) for c in ("name", "source", "agent", "plan", "market", "email")]
    )
    rm = rooms.select(F.col("room_id").alias("_rm_id"), F.col("room_no").alias("_rm_no"))
    j = s.join(r, "reservation_id").join(rm, F.col("room_id") == F.col("_rm_id"), "left")
    pax = F.when(F.col("pax").isNull() | (F.col("pax") == 0), F.lit(1)).otherwise(F.col("pax"))
    return j.select(
        "stay_id",
        "reservation_id",
        *[blank_to_empty("_r_" + c).alias(c) for c in ("name", "source", "agent", "plan", "market", "email")],
        blank_to_empty("_rm_no").alias("room_no"),
        arr.alias("arrival_date"),
        dep.alias("departure_date"),
        F.coalesce(F.datediff(dep, arr), F.lit(0)).cast("int").alias("nights"),
        pax.alias("pax"),
        F.when(F.col("checked_in") == F.lit(True), "In-House").otherwise("Expected").alias("state"),
    ).orderBy("arrival_date", "stay_id")


def _movements(
    spark: SparkSession, s: DataFrame, window: ReportWindow, first: str, first_cond
) -> DataFrame:
    move = lambda ts, first_, departs: F.struct(day_of(ts).alias("day"), first_.alias("_a"), F.lit(departs).alias("_d"))
    per_day = (
        s.select(F.inline(F.array(move("arrival_ts", first_cond, False), move("departure_ts", F.lit(False), True))))
        .filter(F.col("day").between(F.lit(window.date_from), F.lit(window.date_to)))
        .groupBy("day")
        .agg(F.count_if(F.col("_a")).alias(first), F.count_if(F.col("_d")).alias("departures"))
    )
    return dense(spark, per_day, window.date_from, window.date_to, [first, "departures"]).orderBy("day")


def open_movements(
    spark: SparkSession, stays: DataFrame, reservations: DataFrame, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Daily arrivals and departures among open stays that have a booking."""
    s = stays.filter(F.col("status") == "OPEN").join(
        reservations.select("reservation_id"), "reservation_id", "left_semi"
    )
    return _movements(spark, s, window, "arrivals", F.lit(True))


def expected_movements(spark: SparkSession, stays: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily expected arrivals (not checked in) and all departures among uncancelled stays."""
    s = uncancelled_stays(stays)
    return _movements(spark, s, window, "expected_arrivals", F.col("checked_in") == F.lit(False))


def room_type_rates(room_types: DataFrame, home_currency: str = "NRS") -> DataFrame:
    """Room types with single, double and triple rates (NULL gives 0) and currency (NULL gives the
    home currency), in sequence order.

    room_types has (type_id, seq, name, code, rate_single, rate_double, rate_triple, currency).
    """
    return room_types.select(
        "seq",
        "type_id",
        blank_to_empty("name").alias("name"),
        blank_to_empty("code").alias("code"),
        amt("rate_single").alias("rate_single"),
        amt("rate_double").alias("rate_double"),
        amt("rate_triple").alias("rate_triple"),
        F.coalesce(nonblank("currency"), F.lit(home_currency)).alias("currency"),
    ).orderBy("seq", "type_id")


# Lost-and-found status codes.
LOST_FOUND_STATUS = {0: "Found", 1: "Handed Over", 2: "Claimed", 3: "Disposed"}


def lost_and_found(items: DataFrame, users: DataFrame) -> DataFrame:
    """Lost-and-found items with status label and the names of finder and recipient, newest first.

    items has (item_id, location, found_ts, description, status, dept_id, found_by, handed_to);
    users has (user_id, name). The user table plays two roles, joined twice under two names.
    """
    finder = users.select(F.col("user_id").alias("_f_id"), F.col("name").alias("found_by_name"))
    recipient = users.select(F.col("user_id").alias("_h_id"), F.col("name").alias("handed_to_name"))
    j = items.join(finder, F.col("found_by") == F.col("_f_id"), "left").join(
        recipient, F.col("handed_to") == F.col("_h_id"), "left"
    )
    return j.select(
        "item_id",
        "found_ts",
        blank_to_empty("location").alias("location"),
        blank_to_empty("description").alias("description"),
        "status",
        label_map(F.col("status"), LOST_FOUND_STATUS, "Unknown").alias("status_label"),
        blank_to_empty("found_by_name").alias("found_by"),
        blank_to_empty("handed_to_name").alias("handed_to"),
    ).orderBy(F.col("found_ts").desc(), F.col("item_id").desc())


def active_agents(agents: DataFrame) -> DataFrame:
    """Travel agents and debtors whose inactive flag is false or NULL, with contacts, credit limit,
    commission and the two balances, by company."""
    return agents.filter(~F.coalesce(F.col("is_inactive"), F.lit(False))).select(
        "agent_id",
        blank_to_empty("company").alias("company"),
        blank_to_empty("contact_name").alias("contact_name"),
        blank_to_empty("code").alias("code"),
        blank_to_empty("email").alias("email"),
        blank_to_empty("phone").alias("phone"),
        blank_to_empty("mobile").alias("mobile"),
        amt("credit_limit").alias("credit_limit"),
        F.coalesce(F.col("commission_pct"), F.lit(0).cast("decimal(5,2)")).alias("commission_pct"),
        amt("fd_balance").alias("fd_balance"),
        amt("fb_balance").alias("fb_balance"),
    ).orderBy("company", "agent_id")


def source_of_business(
    stays: DataFrame, reservations: DataFrame, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Uncancelled booked stays arriving in the window, per arrival month and booking source:
    stays, booked nights (departure day minus arrival day, never below 0) and pax (NULL counts 1,
    0 counts 0). A stay without a booking is left out; a missing source shows ''."""
    arr = day_of("arrival_ts")
    s = uncancelled_stays(stays).filter(arr.between(F.lit(window.date_from), F.lit(window.date_to)))
    j = s.join(reservations.select("reservation_id", F.col("source").alias("_src")), "reservation_id")
    nights = F.greatest(F.coalesce(F.datediff(day_of("departure_ts"), arr), F.lit(0)), F.lit(0))
    return j.groupBy(F.date_format(arr, "yyyy-MM").alias("month"), blank_to_empty("_src").alias("source")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(nights).cast("long").alias("nights"),
        F.sum(F.coalesce(F.col("pax"), F.lit(1))).cast("long").alias("pax"),
    ).orderBy("month", "source")


def guest_nationality_mix(guests: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Registered guests arriving in the window, per arrival month and nationality (country when
    the nationality is missing or blank, '' when both are): guests and guest nights (departure day
    minus arrival day, never below 0). Room sharers are guests of their own."""
    arr = day_of("arrival_ts")
    g = guests.filter(arr.between(F.lit(window.date_from), F.lit(window.date_to)))
    nationality = F.coalesce(nonblank("nationality"), nonblank("country"), F.lit(""))
    nights = F.greatest(F.coalesce(F.datediff(day_of("departure_ts"), arr), F.lit(0)), F.lit(0))
    return g.groupBy(F.date_format(arr, "yyyy-MM").alias("month"), nationality.alias("nationality")).agg(
        F.count(F.lit(1)).alias("guests"),
        F.sum(nights).cast("long").alias("guest_nights"),
    ).orderBy("month", "nationality")
