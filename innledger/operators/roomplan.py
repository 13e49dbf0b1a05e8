"""Planning rooms by night: double bookings, rooms still to sell, missing charges and room proposals.

A stay takes the nights from its arrival day to the day before its departure day, so a guest may
arrive on the day another leaves.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_WINDOW, ReportWindow
from innledger.functions.expressions import SUM_MONEY, amt, blank_to_empty, day_of, is_live, posted_between
from innledger.operators.occupancy import uncancelled_stays, with_one_row
from innledger.session import materialize

# Room states that can't be sold: out of order and out of service.
UNSOLD_STATES = (3, 6)


def stay_nights(stays: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Uncancelled stays with one row per night they take, in column `night`.

    Nights outside [first, last] are cut off before the rows multiply.
    """
    start, end = day_of("arrival_ts"), F.date_sub(day_of("departure_ts"), 1)
    if first is not None:
        start = F.greatest(start, F.lit(first))
    if last is not None:
        end = F.least(end, F.when(end.isNotNull(), F.lit(last)))
    taken = uncancelled_stays(stays).withColumns({"_start": start, "_end": end}).filter("_start <= _end")
    return taken.withColumn("night", F.explode(F.sequence("_start", "_end"))).drop("_start", "_end")


def sellable(status: Column | str = "status") -> Column:
    """Whether a room can be sold; a room of unknown state can."""
    status = F.col(status) if isinstance(status, str) else status
    return ~F.coalesce(status.isin(*UNSOLD_STATES), F.lit(False))


def room_codes(rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Rooms that can be sold with their type codes: room_id and code.

    A room names its type by sequence number. One that names several types has a row for each, and
    one that names none has a row too, with `typed` false.
    """
    types = room_types.filter("seq is not null").select("seq", "code", F.lit(True).alias("typed"))
    seq = F.expr("try_cast(type_ref as int)").alias("seq")
    return (
        rooms.filter(sellable()).select("room_id", seq).join(types, "seq", "left")
        .select("room_id", "code", F.coalesce("typed", F.lit(False)).alias("typed")).distinct()
    )


def double_bookings(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms and nights that two or more uncancelled stays take, with the stays' ids in order."""
    taken = stay_nights(stays.filter("room_id is not null").select("stay_id", "room_id", "status", "arrival_ts", "departure_ts"))
    clashes = (
        taken.groupBy("room_id", "night").agg(F.sort_array(F.collect_set("stay_id")).alias("stay_ids"))
        .filter(F.size("stay_ids") > 1)
    )
    return clashes.join(rooms.select("room_id", "room_no"), "room_id").select(
        "room_id", "night", "room_no", F.size("stay_ids").cast("bigint").alias("stays"), "stay_ids"
    )


def missing_room_charges(
    stays: DataFrame, rooms: DataFrame, bills: DataFrame, bill_nights: DataFrame, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Nights of the window that a checked-in stay took and nobody charged, per room number.

    A live room posting or nightly charge settles a night, whatever its amount. One stamped exactly
    at midnight belongs to the night before. `rate` is what the stays had agreed, unconverted.
    """
    lo, hi = window.date_from, window.date_to
    night = F.to_date(F.col("bill_ts") - F.expr("interval 1 microsecond")).alias("night")

    def charged(postings: DataFrame) -> DataFrame:
        return posted_between(postings, "bill_ts", lo, hi + timedelta(days=1)).filter(is_live()).select("room_no", night).distinct()

    taken = (
        stay_nights(stays.filter("checked_in and room_id is not null"), lo, hi)
        .select("room_id", "night", "rate").join(rooms.select("room_id", "room_no"), "room_id")
        .groupBy("room_no", "night")
        .agg(F.count("*").alias("stays"), F.sum(amt("rate")).cast(SUM_MONEY).alias("rate"))
    )
    settled = charged(bills.filter("code = 'RC'")).union(charged(bill_nights))
    return taken.join(settled, ["room_no", "night"], "left_anti")


def room_availability(stays: DataFrame, rooms: DataFrame, room_types: DataFrame, as_of: date) -> DataFrame:
    """Rooms, booked stays and rooms left per coming night and room type code.

    Every night up to the last booked one stands with every code that a room type or an uncancelled
    stay has, and with '' for rooms and stays without a type. `free` is negative when overbooked.
    """
    code = blank_to_empty("room_type").alias("room_type")
    booked = stay_nights(stays, first=as_of).groupBy("night", code).agg(F.count("*").alias("booked"))
    offered = (
        room_codes(rooms, room_types).select("room_id", blank_to_empty("code").alias("room_type")).distinct()
        .groupBy("room_type").agg(F.count("*").alias("rooms"))
    )
    codes = (
        room_types.select(blank_to_empty("code").alias("room_type"))
        .union(uncancelled_stays(stays).select(code))
        .union(room_types.sparkSession.createDataFrame([("",)], "room_type string"))
        .distinct()
    )
    last_day = F.max(F.date_sub(day_of("departure_ts"), 1)).alias("_last")
    last = uncancelled_stays(stays).filter(day_of("arrival_ts") < day_of("departure_ts")).agg(last_day)
    grid = with_one_row(codes, last).filter(F.col("_last") >= F.lit(as_of)).select(
        F.explode(F.sequence(F.lit(as_of), "_last")).alias("night"), "room_type"
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return grid.join(offered, "room_type", "left").join(booked, ["night", "room_type"], "left").select(
        "night", "room_type", count("rooms").alias("rooms"), count("booked").alias("booked"),
        (count("rooms") - count("booked")).alias("free"),
    )


PLACED = "stay_id bigint, room_type string, first int, nights int, room_id bigint"


def _place(stays: pd.DataFrame, rooms: pd.DataFrame) -> pd.DataFrame:
    """Give each stay the first suitable room that is free throughout: stays of a certain type first,
    then those that take any, each in order of arrival.

    `first` and the rooms' `busy` nights count days from the reporting day. Days between two arrivals
    or departures are one column of the occupancy table, so a very long stay costs no more.
    """
    stays = stays.assign(any=stays["room_type"].isna()).sort_values(["any", "first", "stay_id"], ignore_index=True)
    rooms = rooms.sort_values("room_id", ignore_index=True)
    edges = np.unique(np.concatenate([stays["first"], stays["first"] + stays["nights"]]))
    busy = np.zeros((len(rooms), len(edges) + 1), dtype=bool)
    suits: dict[str, list[int]] = {}
    for i, (nights, codes) in enumerate(zip(rooms["busy"], rooms["codes"])):
        busy[i, np.searchsorted(edges, np.asarray(nights, dtype=np.int64), "right")] = True
        for code in codes:
            suits.setdefault(code, []).append(i)
    of_code = {code: np.array(found) for code, found in suits.items()}
    every, none = np.arange(len(rooms)), np.array([], dtype=np.int64)
    chosen: list[int | None] = []
    for stay in stays.itertuples():
        suitable = every if pd.isna(stay.room_type) else of_code.get(stay.room_type, none)
        a, b = np.searchsorted(edges, [stay.first, stay.first + stay.nights], "left") + 1
        free = suitable[~busy[suitable, a:b].any(axis=1)]
        if len(free):
            busy[free[0], a:b] = True
        chosen.append(int(rooms["room_id"].iloc[free[0]]) if len(free) else None)
    return stays.assign(room_id=pd.array(chosen, dtype="Int64"))[["stay_id", "room_type", "first", "nights", "room_id"]]


def assign_rooms(
    spark: SparkSession, stays: DataFrame, rooms: DataFrame, room_types: DataFrame, as_of: date, group_rows: int = 20_000
) -> DataFrame:
    """A room for every coming stay without one, or NULL where no suitable room is free throughout.

    Rooms and stays are dealt into groups of about `group_rows`, which are filled side by side. Stays
    that found no room move on to the next group of rooms, until each has seen all of them. Rooms
    only fill up, so a stay that every group has refused really has no room left.
    """
    from_now = lambda day: F.datediff(day, F.lit(as_of))
    nights = F.datediff(day_of("departure_ts"), day_of("arrival_ts"))
    waiting = materialize(
        spark,
        uncancelled_stays(stays).filter(F.col("room_id").isNull() & (day_of("arrival_ts") >= F.lit(as_of)) & (nights >= 1))
        .select("stay_id", "room_type", from_now(day_of("arrival_ts")).alias("first"), nights.alias("nights"), "room_id"),
        "stays-to-place",
    )
    codes = room_codes(rooms, room_types).groupBy("room_id").agg(F.collect_set("code").alias("codes"))
    taken = stay_nights(stays.filter("room_id is not null"), first=as_of).groupBy("room_id").agg(
        F.collect_set(from_now(F.col("night"))).alias("busy")  # nights of one room, each once
    )
    plan = materialize(
        spark,
        codes.join(taken, "room_id", "left").withColumn("busy", F.coalesce("busy", F.array().cast("array<int>"))),
        "room-plan",
    )
    groups = max(1, -(-max(plan.count(), waiting.count()) // group_rows))
    group = lambda key, turn=0: F.pmod(F.xxhash64(key) + turn, F.lit(groups)).alias("group")
    done = []
    for turn in range(groups):
        rooms_by_group = plan.select(group("room_id"), "room_id", "codes", "busy").groupBy("group")
        dealt = waiting.select(group("stay_id", turn), *waiting.columns).groupBy("group")
        tried = materialize(spark, dealt.cogroup(rooms_by_group).applyInPandas(_place, PLACED), "placed-stays")
        done.append(tried.filter("room_id is not null"))
        waiting = tried.filter("room_id is null")
        if turn == groups - 1 or waiting.isEmpty():
            break
        new = done[-1].select("room_id", F.sequence("first", F.expr("first + nights - 1")).alias("new"))
        new = new.groupBy("room_id").agg(F.flatten(F.collect_list("new")).alias("new"))
        busy = F.concat("busy", F.coalesce("new", F.array().cast("array<int>"))).alias("busy")
        plan = materialize(spark, plan.join(new, "room_id", "left").select("room_id", "codes", busy), "room-plan")
    for placed in done:
        waiting = waiting.union(placed)
    return waiting.select("stay_id", "nights", "room_id")
