"""Laws the reports must keep, on the given tables: parts add up to totals, periods add up to
days, and results do not depend on how the data is partitioned."""

from pyspark.sql import functions as F

from innledger import jobs
from innledger.config import DEFAULT_WINDOW
from innledger.functions.calendar import stand_in_bs_months
from innledger.operators import occupancy, revenue
from innledger.plans import reports
from innledger.sources.tables import HotelTables


def test_department_total_equals_sum_of_codes(spark, small_dir):
    total = jobs.revenue_by_department_job(spark, small_dir).first()["total"]
    assert total == jobs.revenue_by_code_job(spark, small_dir).agg(F.sum("total")).first()[0]


def test_operational_income_law(spark, small_dir):
    pnl = jobs.profit_and_loss_job(spark, small_dir).first()
    split = jobs.income_split_job(spark, small_dir)
    op = split.filter(~F.col("is_below_line")).agg(F.sum("net")).first()[0]
    assert pnl["operational_income"] == op
    assert pnl["direct"] + pnl["indirect"] + pnl["other_expenses"] + pnl["payroll"] == pnl["total_expenses"]
    assert pnl["gl_revenue"] - pnl["total_expenses"] == pnl["net_profit"]


def test_fiscal_year_rows_equal_year_to_date_report(spark, small_dir):
    ytd = jobs.profit_and_loss_job(spark, small_dir).first().asDict()
    last = jobs.fiscal_year_profit_and_loss_job(spark, small_dir).orderBy(F.col("fy_start").desc()).first().asDict()
    for k in ("gl_revenue", "direct", "indirect", "other_expenses", "net_profit", "bill_revenue"):
        assert ytd[k] == last[k], k


def test_month_summary_adds_up_to_days(spark, small_dir):
    months = jobs.bs_month_summary_job(spark, small_dir)
    days = jobs.department_revenue_job(spark, small_dir)
    occ = jobs.daily_occupancy_job(spark, small_dir)
    assert months.agg(F.sum("days")).first()[0] == days.count()
    assert months.agg(F.sum("room_nights")).first()[0] == occ.agg(F.sum("rc_rooms")).first()[0]
    cash = jobs.cash_received_job(spark, small_dir).agg(F.sum("cash")).first()[0]
    assert months.agg(F.sum("cash")).first()[0] == cash


def test_month_to_date_equals_sum_of_days_at_period_end(spark, small_dir):
    otd = jobs.occupancy_to_date_job(spark, small_dir)
    per = jobs.reporting_periods_job(spark, small_dir)
    occ = jobs.daily_occupancy_job(spark, small_dir)
    ends = per.filter(F.col("mtd_end") == F.col("day")).select("day", "mtd_start")
    sums = ends.alias("e").join(occ.alias("o"), (F.col("o.day") >= F.col("e.mtd_start")) & (F.col("o.day") <= F.col("e.day"))) \
        .groupBy("e.day").agg(F.sum("o.rc_rooms").alias("s"))
    check = sums.join(otd, "day").filter(F.col("s") != F.col("mtd_room_nights"))
    assert check.count() == 0


def test_statement_subtotals_equal_their_parts(spark, small_dir):
    st = jobs.revenue_statement_job(spark, small_dir)
    wide = st.groupBy("day").pivot("line_no").agg(F.first("today"))
    bad = wide.filter(F.abs(F.col("3") - F.col("1") - F.col("2")) > 0.011)
    assert bad.count() == 0
    total = wide.filter(F.col("10") != F.col("1") + F.col("2") + F.col("4") + F.col("5") + F.col("7") + F.col("8") + F.col("9"))
    assert total.count() == 0


def test_composites_equal_their_parts(spark, small_dir):
    dash = jobs.daily_dashboard_job(spark, small_dir)
    occ = jobs.daily_occupancy_job(spark, small_dir).select("day", "rc_rooms")
    assert dash.join(occ, "day").filter(F.col("room_nights") != F.col("rc_rooms")).count() == 0
    stats = jobs.daily_stats_job(spark, small_dir)
    sr = jobs.stats_revenue_job(spark, small_dir).select("day", F.col("total").alias("t2"))
    assert stats.join(sr, "day").filter(F.col("total") != F.col("t2")).count() == 0
    assert dash.count() == stats.count() == DEFAULT_WINDOW.date_to.toordinal() - DEFAULT_WINDOW.date_from.toordinal() + 1


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = HotelTables(spark, small_dir)
    months = stand_in_bs_months(spark)
    a = sorted(reports.cash_received(spark, t.bills, months).collect())
    b = sorted(reports.cash_received(spark, t.bills.repartition(13, "room_no"), months).collect())
    assert a == b
    c = sorted(occupancy.daily_pax(spark, t.stays.repartition(5)).collect())
    d = sorted(occupancy.daily_pax(spark, t.stays.coalesce(1)).collect())
    assert c == d
    e = sorted(revenue.department_revenue(spark, t.bills.repartition(3, "code")).collect())
    assert e == sorted(jobs.department_revenue_job(spark, small_dir).collect())


def test_digest_figures_equal_their_parts(spark, small_dir):
    from datetime import date

    dig = {r["day"]: r for r in jobs.daily_digest_job(spark, small_dir).collect()}
    occ = {r["day"]: r for r in jobs.daily_occupancy_job(spark, small_dir).collect()}
    pax = {r["day"]: r["pax"] for r in jobs.daily_pax_job(spark, small_dir).collect()}
    outs = {r["day"]: r["checkouts"] for r in jobs.daily_checkouts_job(spark, small_dir).collect()}
    cash = {r["day"]: r["cash"] for r in jobs.cash_received_job(spark, small_dir).collect()}
    for d, r in dig.items():
        assert (r["rooms"], r["total_rooms"], r["pct"]) == (occ[d]["rc_rows"], occ[d]["capacity"], occ[d]["pct_rows"])
        assert r["pax"] == pax[d] and r["checkouts"] == outs[d]
        assert abs(r["cash"] - float(cash[d])) <= 0.5
        assert "{:,}".format(r["total_rev"]) in r["message"]
    day = date(2024, 12, 1)
    ov = revenue.revenue_overview(HotelTables(spark, small_dir).bills, day, day).first()
    assert abs(dig[day]["room_rev"] - float(ov["room"])) <= 0.5
    assert abs(dig[day]["total_rev"] - float(ov["room"] + ov["spa"] + ov["restaurant"])) <= 1.5


def test_folio_documents_parse_to_their_lines(spark, small_dir):
    import json

    docs = jobs.report_json_job(spark, small_dir)
    lines = jobs.master_folio_job(spark, small_dir)
    assert docs.count() == lines.select("master_bill_id").distinct().count()
    some = [r for r in docs.orderBy("master_bill_id").limit(25).collect()]
    ids = [r["master_bill_id"] for r in some]
    by_id = {}
    for r in lines.filter(F.col("master_bill_id").isin(ids)).orderBy("master_bill_id", "line_no").collect():
        by_id.setdefault(r["master_bill_id"], []).append(r)
    for r in some:
        doc = json.loads(r["doc"])
        assert doc["master_bill_id"] == r["master_bill_id"]
        assert len(doc["lines"]) == r["line_count"] == len(by_id[r["master_bill_id"]])
        for got, want in zip(doc["lines"], by_id[r["master_bill_id"]]):
            assert got["day"] == want["day"].isoformat() and got["time"] == want["time"]
            assert got["code"] == want["code"] and got["source"] == want["source"]
            assert abs(got["amount"] - float(want["amount"])) < 1e-9 and got["pay_mode"] == want["pay_mode"]
