"""Hand-computed cases on made-up rows: open balances, replaced stream inputs, calendar and sessions."""

import os
import shutil
import subprocess
import sys
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from innledger import jobs
from innledger.config import DEFAULT_SITE
from innledger.operators import calendar_ops, occupancy
from innledger.operators.folio import folio_balances

FOLIO = "master_bill_id bigint, source string, day date, time string, room_no string, code string, amount decimal(18,2), pay_mode string"


def test_balance_counts_open_charges_once(spark):
    d = date(2024, 5, 1)
    rows = [
        (1, "posting", d, "23:50", "101", "RC", 5000, "0"), (1, "night", d, "23:50", "101", "RC", 5000, "0"),
        (1, "posting", date(2024, 5, 3), "00:00", "101", "RC", 4000, "0"), (1, "night", date(2024, 5, 2), "23:59", "101", "RC", 4000, "0"),
        (1, "night", date(2024, 5, 3), "23:50", "101", "RC", 3000, "0"),
        (1, "posting", d, "20:00", "101", "RES", 700, "1"), (1, "posting", d, "21:00", "101", "BAR", 300, "3"),
        (1, "posting", d, "21:00", "101", None, 50, "0"), (1, "posting", d, "22:00", "101", "PMT", 2000, "1"),
    ]
    rows = [(*r[:6], Decimal(r[6]), r[7]) for r in rows]
    r = folio_balances(spark.createDataFrame(rows, FOLIO), DEFAULT_SITE.non_revenue_codes).first()
    assert (r.lines, r.charges, r.credits, r.balance) == (9, 12050, 2000, 10050)


def test_stream_follows_a_replaced_file(spark, small_dir, tmp_path):
    target = tmp_path / "rooms.parquet"
    shutil.copyfile(os.path.join(small_dir, "rooms.parquet"), target)
    counts = lambda: sorted(map(str, jobs.live_room_status_job(spark, str(tmp_path)).collect()))
    before = counts()
    dirty = spark.read.parquet(str(target)).withColumn("status", F.lit(2))
    dirty.coalesce(1).write.parquet(str(tmp_path / "new"))
    shutil.copyfile(next((tmp_path / "new").glob("*.parquet")), target)
    after = counts()
    assert before != after and after == counts()


def test_days_of_any_year_have_a_label(spark):
    days = spark.createDataFrame([(date(2027, 3, 1),), (date(2001, 1, 1),)], "day date")
    assert calendar_ops.with_bs_date(days, "day", jobs._months(spark)).filter("bs_label is null").count() == 0


def test_early_periods_count_in_full(spark, small_dir):
    tables = jobs._tables(spark, small_dir)
    periods = spark.createDataFrame([("a", "2023-06-01", date(2023, 9, 30)), ("b", "2023-09-01", date(2023, 9, 30)), ("c", "bad", date(2023, 9, 30))], "p string, start string, end date")
    rows = {r.p: r for r in occupancy.range_occupancy(spark, tables.bills, tables.rooms, periods).collect()}
    live = tables.bills.filter("code = 'RC' and coalesce(is_void, false) = false and bill_ts < '2023-10-01'")
    assert rows["a"].occupied_rn == live.count()
    assert rows["b"].occupied_rn == live.filter("bill_ts >= '2023-09-01'").count()
    assert rows["c"].occupied_rn == rows["c"].total_rn == 0


def test_session_without_a_checkpoint_setting(small_dir, tmp_path):
    """A new process with an empty Spark configuration runs a report that writes between steps."""
    code = (
        "from innledger.session import local_session\nfrom innledger import jobs\n"
        f"print(jobs.occupancy_to_date_job(local_session(2, 2), {small_dir!r}).count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0
