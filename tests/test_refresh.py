"""Refreshing stored tables by month: only changed months are written, and the rest stays as it is."""

import os
from datetime import datetime

from innledger.sources.refresh import read_stored, refresh_table

from .helpers import bag

SCHEMA = "id bigint, arrival_ts timestamp_ntz, a string, b string"


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_refresh_equals_the_newer_table(spark, tmp_path):
    at = lambda month: datetime(2025, month, 5)
    older = [(1, at(1), "x", None), (2, at(2), "x", "y"), (3, at(3), None, None), (4, at(4), "x", "y"), (5, None, "x", "y"), (6, at(4), "s", "s"), (6, at(4), "s", "s")]
    newer = [(1, at(1), "x", None), (2, at(5), "x", "y"), (7, at(3), None, None), (3, at(3), None, None), (5, None, None, "x"), (6, at(4), "s", "s"), (6, at(4), "s", "s")]
    table = f"{tmp_path}/table"
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (older, newer)]
    assert refresh_table(spark, table, frames[0], "id").filter("change = 'inserted'").count() == 6
    before = files(table)
    changes = {r.id: (r.change, r.month_before and r.month_before.month, r.month_after and r.month_after.month) for r in refresh_table(spark, table, frames[1], "id").collect()}
    assert changes == {2: ("updated", 2, 5), 4: ("deleted", 4, None), 5: ("updated", None, None), 7: ("inserted", None, 3)}
    assert bag(read_stored(spark, table, frames[1]).collect()) == bag(newer)
    current = {f.removeprefix("file:").removeprefix("//") for f in read_stored(spark, table, frames[1]).inputFiles()}
    january = {f for f in before if "stored_month=2025-01" in f}
    assert january and january <= current and len(before & current) == len(january)  # the only month without a change
    after = files(table)
    assert refresh_table(spark, table, frames[1], "id").count() == 0 and files(table) == after


def test_a_table_can_become_empty(spark, tmp_path):
    rows = spark.createDataFrame([(1, datetime(2025, 1, 1), "x", None)], SCHEMA)
    refresh_table(spark, f"{tmp_path}/table", rows, "id")
    assert refresh_table(spark, f"{tmp_path}/table", rows.limit(0), "id").first().change == "deleted"
    assert read_stored(spark, f"{tmp_path}/table", rows).count() == 0
    assert refresh_table(spark, f"{tmp_path}/table", rows, "id").first().change == "inserted"
    assert read_stored(spark, f"{tmp_path}/table", rows).count() == 1
