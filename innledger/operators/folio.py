"""Guest folios: each master bill's postings and nightly room charges, and their export as JSON.

A folio takes the live postings of the master bill's first listed room from the arrival day to the
departure day plus one, whatever their code or guest, and the master bill's live nightly charges.
Matching postings to stays is an interval join; it is run as an equi-join on (room, day) after
expanding each stay to its days, so only true matches are ever paired (never all postings of a
room against all stays of that room).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from innledger.functions.conform import clean_code
from innledger.functions.expressions import amt, day_of, is_live, money2, posted_between, rate_or_one
from innledger.sources import export
from innledger.sources.export import report_json


def master_folio(
    master_bills: DataFrame, bills: DataFrame, bill_nights: DataFrame, mb_ids: list[int] | None = None
) -> DataFrame:
    """Folio lines of every master bill, or of those in `mb_ids`, numbered in folio order.

    Order: day, postings before nightly charges, posting time, then bill number. A night may show
    twice (as a posting and as a nightly charge), as in the source system. For chosen master bills, only
    postings from the first arrival to the day after the last departure are read; an unknown id has no lines.
    """
    if mb_ids is not None:
        chosen = F.col("master_bill_id").isin(*mb_ids)
        master_bills, bill_nights = master_bills.filter(chosen), bill_nights.filter(chosen)
        first, last = master_bills.agg(F.min(day_of("arrival_ts")), F.max(day_of("departure_ts"))).first()
        bills = posted_between(bills, "bill_ts", first, last + timedelta(days=1)) if last else bills.limit(0)
    mb = master_bills.select(
        "master_bill_id",
        clean_code(F.split_part(F.col("room_list"), F.lit(","), F.lit(1))).alias("first_room"),
        day_of("arrival_ts").alias("_arr"),
        day_of("departure_ts").alias("_dep"),
    )
    stay_days = mb.filter(
        F.col("first_room").isNotNull() & (F.col("first_room") != "") & F.col("_dep").isNotNull()
        & (F.col("_arr") <= F.date_add("_dep", 1))
    ).select(
        "master_bill_id",
        "first_room",
        F.explode(F.sequence(F.col("_arr"), F.date_add("_dep", 1))).alias("day"),
    )
    # Only rooms listed first on some master bill can match; dropping the others (house room,
    # walk-ins) before the (room, day) join keeps them out of its shuffle. The room set is bounded
    # by the property's rooms, so Spark broadcasts it on size.
    first_rooms = mb.filter("first_room <> ''").select(F.col("first_room").alias("room_no")).distinct()
    posts = (
        bills.filter(is_live("is_void") & F.col("room_no").isNotNull())
        .join(first_rooms, "room_no", "left_semi")
        .withColumn("day", day_of("bill_ts"))
    )
    post_lines = posts.join(
        stay_days, (F.col("room_no") == F.col("first_room")) & (posts["day"] == stay_days["day"])
    ).select(
        "master_bill_id",
        F.lit("posting").alias("source"),
        posts["day"].alias("day"),
        "bill_ts",
        "bill_no",
        "room_no",
        "code",
        F.col("code").alias("description"),
        money2(amt("total") * rate_or_one()).alias("amount"),
        F.when(F.col("pay_mode").isNull() | (F.col("pay_mode") == 0), F.lit("0"))
        .otherwise(F.col("pay_mode").cast("string"))
        .alias("pay_mode"),
        "receipt_no",
        F.lit(0).alias("_src"),
    )
    night_lines = (
        bill_nights.filter(is_live("is_void"))
        .join(master_bills.select("master_bill_id"), "master_bill_id", "left_semi")
        .select(
            "master_bill_id",
            F.lit("night").alias("source"),
            day_of("bill_ts").alias("day"),
            "bill_ts",
            F.lit(None).cast("string").alias("bill_no"),
            "room_no",
            F.lit("RC").alias("code"),
            F.lit("Room Charge").alias("description"),
            money2(amt("total") * rate_or_one()).alias("amount"),
            F.lit("0").alias("pay_mode"),
            F.lit(None).cast("string").alias("receipt_no"),
            F.lit(1).alias("_src"),
        )
    )
    lines = post_lines.unionByName(night_lines)
    w = Window.partitionBy("master_bill_id").orderBy(
        "day", "_src", "bill_ts", "bill_no", "room_no", "code", "amount", "receipt_no"
    )
    return lines.select(
        "master_bill_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        "source",
        "day",
        F.date_format("bill_ts", "HH:mm").alias("time"),
        "room_no",
        "code",
        "description",
        "amount",
        "pay_mode",
        "receipt_no",
    )


def folio_documents(folio: DataFrame) -> DataFrame:
    """One JSON document per master bill: {"master_bill_id", "lines": [...]}, lines in folio order,
    each with day (yyyy-MM-dd), time, code, description, room_no, amount, pay_mode and source."""
    fields = ["day", "time", "code", "description", "room_no", "amount", "pay_mode", "source"]
    return report_json(folio, ["master_bill_id"], fields, ["line_no"])


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write one document per line as text files (one file set per run, replacing the folder)."""
    export.write_json_lines(docs, path)


def read_json_lines(spark, path: str) -> DataFrame:
    """Folio documents read back from their JSON-lines files, with key and line count taken from
    each document (the written files are the result, so nothing is computed twice)."""
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", "$.master_bill_id").cast("long").alias("master_bill_id"),
        F.col("value").alias("doc"),
        F.json_array_length(F.get_json_object("value", "$.lines")).cast("long").alias("line_count"),
    )


def folio_balances(folio: DataFrame, non_revenue_codes: tuple[str, ...]) -> DataFrame:
    """Per master bill: folio lines, charges, credits and the balance still open.

    Charges are the lines with a revenue code, or none, that are not settled: those paid at once
    (pay mode 1 or 2) and complimentary ones (3) are left out. A night that stands in the folio both
    as a posting and as a nightly charge counts once, by its posting; postings up to noon belong to
    the night before. Credits are the lines with a payment, advance or transfer code.
    """
    credit = F.coalesce(F.col("code").isin(*non_revenue_codes), F.lit(False))
    room = F.coalesce(F.col("code") == "RC", F.lit(False))
    open_ = ~F.col("pay_mode").isin("1", "2", "3")
    night = F.when(room, F.date_sub("day", (F.col("time") < "12:00").cast("int")))
    nightly = F.col("source") == "night"
    amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0))
    by_night = folio.groupBy("master_bill_id", night.alias("night"), F.when(room, F.col("room_no")).alias("room_no")).agg(
        F.count(F.lit(1)).alias("lines"),
        amount(~credit & open_ & ~nightly).alias("posted"),
        amount(nightly).alias("nightly"),
        F.max(room & ~nightly).alias("has_posting"),
        amount(credit).alias("credits"),
    )
    charged = F.col("posted") + F.when(F.col("has_posting"), 0).otherwise(F.col("nightly"))
    money = "decimal(38,2)"
    return by_night.groupBy("master_bill_id").agg(
        F.sum("lines").alias("lines"), F.sum(charged).cast(money).alias("charges"), F.sum("credits").cast(money).alias("credits")
    ).select(
        "master_bill_id", "lines", "charges", "credits", (F.col("charges") - F.col("credits")).cast(money).alias("balance")
    ).orderBy("master_bill_id")
