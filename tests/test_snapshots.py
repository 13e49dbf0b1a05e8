"""The snapshot loader: schema check before writing, idempotent rerun, and reports over the
month-partitioned snapshots equal to reports over the raw tables, with partitions pruned."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from innledger import jobs
from innledger.sources import snapshots
from innledger.sources.schemas import SchemaMismatch
from innledger.sources.tables import read_raw

from .helpers import bag


@pytest.fixture(scope="module")
def snapshot_dir(spark, small_dir):
    out = tempfile.mkdtemp(prefix="snap-")
    first = snapshots.load_hotel_tables(spark, small_dir, out).collect()
    again = snapshots.load_hotel_tables(spark, small_dir, tempfile.mkdtemp(prefix="snap-")).collect()
    assert first == again
    assert all(r["rows_read"] == r["rows_written"] for r in first)
    return out


def test_schema_mismatch_fails_before_writing(spark, small_dir):
    bad = tempfile.mkdtemp(prefix="bad-")
    for name in ("accounts", "bills"):
        df = read_raw(spark, small_dir, name)
        if name == "bills":
            df = df.drop("fx_rate")  # deliberately broken copy for the test
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="out-")
    with pytest.raises(SchemaMismatch):
        snapshots.load_hotel_tables(spark, bad, out, ["accounts", "bills"])
    assert os.listdir(out) == []


@pytest.mark.parametrize("name", ["department_revenue", "gl_activity", "cash_received", "room_rack", "daily_dashboard"])
def test_reports_from_snapshots_equal_raw(spark, small_dir, snapshot_dir, name):
    a = getattr(jobs, name + "_job")(spark, small_dir).collect()
    b = getattr(jobs, name + "_job")(spark, snapshot_dir).collect()
    assert sorted(a) == sorted(b)


def test_posting_window_prunes_month_partitions(spark, snapshot_dir):
    df = jobs.revenue_by_code_job(spark, snapshot_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(posting_month" in plan
    months = spark.read.parquet(os.path.join(snapshot_dir, "bills")).select("posting_month").distinct().count()
    read = df.count()
    assert months > 12 and read > 0
    assert spark.read.parquet(os.path.join(snapshot_dir, "bills")).filter(F.col("posting_month") < "2024-07").count() > 0


def test_one_folio_reads_only_the_months_of_its_stay(spark, small_dir, snapshot_dir):
    stays = jobs._tables(spark, small_dir).master_bills.filter("arrival_ts between '2024-03-05' and '2024-03-20' and departure_ts < '2024-03-28'")
    ids = [r.master_bill_id for r in stays.orderBy("master_bill_id").limit(2).collect()]
    chosen = jobs.master_folio_job(spark, snapshot_dir, ids)
    whole = jobs.master_folio_job(spark, small_dir).filter(F.col("master_bill_id").isin(ids))
    assert bag(chosen.collect()) == bag(whole.collect()) and chosen.count() > 0
    files = chosen.filter("source = 'posting'")._jdf.queryExecution().executedPlan().toString()
    assert "(posting_month#" in files and ">= 2024-03)" in files and "<= 2024-03)" in files
    assert jobs.master_folio_job(spark, small_dir, [-1]).count() == 0
