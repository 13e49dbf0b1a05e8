"""Checking the links between the hotel's tables, which declare no keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Referring column and the column that should hold its values.
LINKS = {
    "guests.master_bill_id": "master_bills.master_bill_id", "bill_nights.master_bill_id": "master_bills.master_bill_id",
    "bill_nights.guest_id": "guests.guest_id", "stays.reservation_id": "reservations.reservation_id",
    "guests.reservation_id": "reservations.reservation_id", "stays.room_id": "rooms.room_id", "bills.room_no": "rooms.room_no",
    "bill_nights.room_no": "rooms.room_no", "guests.room_no": "rooms.room_no", "gl_lines.account_code": "accounts.code",
    "accounts.parent_code": "accounts.code", "store_transactions.voucher_no": "gl_lines.voucher_no",
    "journal_vouchers.voucher_no": "gl_lines.voucher_no", "bill_items.cover_id": "covers.cover_id", "bill_items.menu_id": "menu.menu_id",
}


def _values(tables: Mapping[str, DataFrame], columns: list[str]) -> DataFrame:
    """Every value of the columns (`table.column`) as text with its number of rows; each table is read once."""
    by_table: dict[str, list[str]] = {}
    for column in columns:
        by_table.setdefault(column.split(".")[0], []).append(column)
    parts = []
    for table, names in by_table.items():
        values = (F.struct(F.lit(c).alias("column"), F.col(c.split(".")[1]).cast("string").alias("value")) for c in names)
        parts.append(tables[table].select(F.inline(F.array(*values))))
    return reduce(DataFrame.union, parts).groupBy("column", "value").agg(F.count("*").alias("rows"))


def check_links(
    spark: SparkSession, tables: Mapping[str, DataFrame], out: str, links: Mapping[str, str] = LINKS, house_room: str = "999"
) -> DataFrame:
    """For each link the rows of the referring table, and how many are empty or lead nowhere.

    `tables` holds conformed tables by name. Writes every broken value to `out`, a new folder: link, value
    and rows. The house room has no row in `rooms` and is never broken. Rows are counted per value before
    any value is looked up, so a value that very many rows share is looked up once.
    """
    target = F.try_element_at(F.create_map(*(F.lit(x) for pair in links.items() for x in pair)), F.col("column"))
    known = _values(tables, sorted(set(links.values()))).select(F.col("column").alias("target"), "value", F.lit(True).alias("known"))
    used = _values(tables, list(links)).select(F.col("column").alias("link"), target.alias("target"), "value", "rows")
    empty = F.coalesce("value", F.lit("")) == ""
    house = (F.col("target") == "rooms.room_no") & (F.col("value") == house_room)
    judged = used.join(known, ["target", "value"], "left").withColumns({"empty": empty, "broken": ~empty & ~house & F.col("known").isNull()})
    judged.filter("broken").select("link", "value", "rows").write.parquet(out)

    # Sums of the broken values come from what was written; links of empty tables have zeros.
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, links))).alias("link"))
    counted = used.groupBy("link").agg(F.sum("rows").alias("rows"), F.sum(F.when(empty, F.col("rows"))).alias("empty"))
    broken = spark.read.parquet(out).groupBy("link").agg(F.sum("rows").alias("broken"), F.count("*").alias("broken_values"))
    found = every.join(counted, "link", "left").join(broken, "link", "left")
    return found.select("link", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "empty", "broken", "broken_values")))
