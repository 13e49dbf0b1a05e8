"""Plan checks: no Python in any report plan, no cartesian products, date filters reach the scan."""

from datetime import date

import pytest

from innledger import jobs
from innledger.config import ReportWindow

ALL = sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))
STREAMS = {"live_daily_kpis", "live_room_status", "live_sittings", "live_charge_check", "load_hotel_tables", "report_json"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in ALL if n not in STREAMS])
def test_plan_is_jvm_only(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name + "_job")(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert bad not in plan, bad


def test_posting_window_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(jobs.department_revenue_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(bill_ts), GreaterThanOrEqual(bill_ts" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.revenue_overview_job(spark, small_dir))
    assert "guest_name" not in plan and "remarks" not in plan


def test_movements_read_stays_once(spark, small_dir):
    assert plan_of(jobs.expected_movements_job(spark, small_dir)).count("FileScan parquet") == 1


def test_guests_in_house_are_bounded_in_the_scan(spark, small_dir):
    plan = plan_of(jobs.daily_pax_job(spark, small_dir))
    assert "GreaterThanOrEqual(departure_ts,2023-07-01" in plan


def test_a_job_reports_on_other_days(spark, small_dir):
    window = ReportWindow(date(2024, 2, 1), date(2024, 2, 3), date(2024, 2, 3))
    whole = jobs.daily_pax_job(spark, small_dir).filter("day between '2024-02-01' and '2024-02-03'").collect()
    assert jobs.daily_pax_job(spark, small_dir, window).collect() == whole and len(whole) == 3
