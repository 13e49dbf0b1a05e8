"""Hand-computed cases of the business rules, on small made-up tables built by the tests."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from innledger.config import ReportWindow, Site
from innledger.functions.calendar import stand_in_bs_months
from innledger.functions.conform import conform
from innledger.operators import calendar_ops, frontdesk, ledger, occupancy, revenue
from innledger.operators.folio import master_folio
from innledger.plans import finance

from .rows import DAY, D, frame, one_day_of_postings

W1 = ReportWindow(DAY, DAY, DAY)


def bills(spark, rows=None):
    return conform(frame(spark, "bills", rows if rows is not None else one_day_of_postings()))


def test_dashboard_statement_lines(spark):
    st = {r["label"]: r for r in revenue.revenue_statement(spark, bills(spark), W1).collect()}
    assert st["Room Sales"]["today"] == Decimal("11200.00")
    assert st["Meal Plan"]["today"] == Decimal("1150.00")
    assert st["Total"]["today"] == Decimal("12730.00")
    assert st["Room Revenue"]["is_subtotal"] and not st["Total"]["is_subtotal"]
    assert st["Total"]["yesterday"] == 0


def test_overview_policy(spark):
    r = revenue.revenue_overview(bills(spark), DAY, DAY).first()
    assert (r["room"], r["restaurant"], r["total"]) == (Decimal("12350.00"), Decimal("1600.00"), Decimal("13950.00"))


def test_stats_policy(spark):
    r = revenue.stats_revenue(spark, bills(spark), W1).first()
    assert (r["room"], r["total"]) == (12200, 13860)


def test_pnl_department_fold_keeps_null_code(spark):
    r = revenue.revenue_by_department(revenue.revenue_by_code(bills(spark), DAY, DAY)).first()
    assert (r["beverage"], r["other"], r["total"]) == (Decimal("500.00"), Decimal("95.00"), Decimal("12955.00"))


def test_cash_is_mode_one_over_all_codes(spark):
    r = revenue.stats_revenue(spark, bills(spark), W1).first()
    assert r["cash"] == 910


def test_occupancy_counts_rows_and_rooms(spark):
    rooms = frame(spark, "rooms", [{"room_id": i, "room_no": str(100 + i)} for i in range(27)])
    r = occupancy.daily_occupancy(spark, bills(spark), rooms, W1).first()
    assert (r["rc_rooms"], r["pct_rooms"], r["rc_rows"], r["pct_rows"]) == (2, 7.4, 3, 11.1)


def test_occupancy_may_exceed_capacity(spark):
    rows = [{"bill_no": f"N{i}", "bill_ts": datetime(2024, 3, 10, 22), "code": "RC", "room_no": str(101 + i % 27)}
            for i in range(28)]
    rooms = frame(spark, "rooms", [{"room_id": i, "room_no": str(101 + i)} for i in range(27)])
    r = occupancy.daily_occupancy(spark, bills(spark, rows), rooms, W1).first()
    assert r["rc_rows"] == 28 and r["pct_rows"] == 103.7


def test_midnight_postings_fall_on_their_own_days(spark):
    rows = [{"bill_no": "A", "bill_ts": datetime(2024, 3, 9, 23, 59, 59), "code": "RC", "room_no": "101"},
            {"bill_no": "B", "bill_ts": datetime(2024, 3, 10, 0, 0, 0), "code": "RC", "room_no": "101"}]
    w = ReportWindow(date(2024, 3, 9), date(2024, 3, 11), date(2024, 3, 11))
    rooms = frame(spark, "rooms", [{"room_id": 1, "room_no": "101"}])
    got = {r["day"]: (r["rc_rows"], r["prev_rc_rows"]) for r in occupancy.daily_occupancy(spark, bills(spark, rows), rooms, w).collect()}
    assert got == {date(2024, 3, 9): (1, 0), date(2024, 3, 10): (1, 1), date(2024, 3, 11): (0, 1)}


def test_empty_day_gives_zeros_and_zero_yesterday(spark):
    rows = [{"bill_no": "A", "bill_ts": datetime(2024, 3, 9, 12), "code": "RES", "total": D(10)},
            {"bill_no": "B", "bill_ts": datetime(2024, 3, 11, 12), "code": "RES", "total": D(20)}]
    w = ReportWindow(date(2024, 3, 9), date(2024, 3, 11), date(2024, 3, 11))
    food = {r["day"]: (r["today"], r["yesterday"]) for r in revenue.revenue_statement(spark, bills(spark, rows), w).collect()
            if r["label"] == "Food"}
    assert food[date(2024, 3, 10)] == (0, 10) and food[date(2024, 3, 11)] == (20, 0)


def test_frozen_month_to_date_end(spark):
    months = stand_in_bs_months(spark)
    # Stand-in BS month 4 starts 17 July; day 5 is 21 July 2024.
    days = spark.createDataFrame([(date(2024, 7, 21),)], "day date")
    same = calendar_ops.reporting_periods(days, months, date(2024, 8, 5)).first()
    nxt = calendar_ops.reporting_periods(days, months, date(2024, 8, 25)).first()
    assert same["mtd_days"] == 20 and same["mtd_end"] == date(2024, 8, 5)
    assert nxt["mtd_days"] == 5 and nxt["mtd_end"] == date(2024, 7, 21)
    assert same["fy_start"] == date(2024, 7, 17) and same["fy_label"] == "FY 2081/2082"


def test_fiscal_start_rules_on_10_july(spark):
    df = spark.createDataFrame([(date(2025, 7, 10),), (date(2025, 7, 17),)], "day date")
    got = {r["day"]: (r["start_this_july"], r["start_latest"]) for r in calendar_ops.with_fiscal_start(df, "day").collect()}
    assert got[date(2025, 7, 10)] == (date(2025, 7, 17), date(2024, 7, 17))
    assert got[date(2025, 7, 17)] == (date(2025, 7, 17), date(2025, 7, 17))


def test_bs_dates_round_trip(spark):
    months = stand_in_bs_months(spark)
    days = spark.range(0, 800).select(F.date_add(F.lit(date(2023, 1, 1)), F.col("id").cast("int")).alias("day"))
    labelled = calendar_ops.with_bs_date(days, "day", months)
    back = calendar_ops.bs_to_ad(labelled, months, date(2100, 1, 1))
    assert back.filter((F.col("ad_date") != F.col("day")) | F.col("ad_date").isNull()).count() == 0


def test_stays_null_status_and_backwards_give_no_pax(spark):
    rows = [
        {"stay_id": 1, "reservation_id": 1, "arrival_ts": datetime(2024, 3, 9), "departure_ts": datetime(2024, 3, 11), "pax": 2, "status": None},
        {"stay_id": 2, "reservation_id": 1, "arrival_ts": datetime(2024, 3, 11), "departure_ts": datetime(2024, 3, 9), "pax": 2, "status": "open"},
        {"stay_id": 3, "reservation_id": 1, "arrival_ts": datetime(2024, 3, 8), "departure_ts": datetime(2024, 3, 10), "pax": 0, "status": " Open"},
        {"stay_id": 4, "reservation_id": 1, "arrival_ts": datetime(2024, 3, 10), "departure_ts": datetime(2024, 3, 12), "pax": None, "status": "closed"},
        {"stay_id": 5, "reservation_id": 1, "arrival_ts": datetime(2024, 3, 10), "departure_ts": datetime(2024, 3, 12), "pax": 3, "status": "x"},
    ]
    stays = conform(frame(spark, "stays", rows))
    r = occupancy.daily_pax(spark, stays, W1).first()
    # changeover day: stay 3 leaves (pax 0 counts 0) and stay 4 arrives (NULL pax counts 1)
    assert (r["pax"], r["stays"]) == (1, 2)


def test_room_status_null_and_unknown(spark):
    rooms = conform(frame(spark, "rooms", [{"room_id": 1, "room_no": "101", "status": None},
                                           {"room_id": 2, "room_no": "102", "status": 8},
                                           {"room_id": 3, "room_no": "103", "status": 6}]))
    guests = frame(spark, "guests", [])
    grid = {r["room_no"]: (r["status_label"], r["status_group"]) for r in frontdesk.room_grid(rooms, guests, DAY).collect()}
    assert grid == {"101": ("Vacant", "vacant"), "102": ("Unknown", "vacant"), "103": ("Out of Service", "ooo")}
    rack = frontdesk.rack_counts(rooms).first().asDict()
    assert rack == {"occupied": 0, "vacant": 0, "dirty": 0, "ooo": 1, "inspect": 0, "departure": 0, "houseuse": 0}


def test_two_guests_in_a_room_give_two_grid_rows(spark):
    rooms = conform(frame(spark, "rooms", [{"room_id": 1, "room_no": "101", "status": 0}]))
    guests = conform(frame(spark, "guests", [
        {"guest_id": g, "room_no": "101 ", "name": f"Made-up Guest {g}", "arrival_ts": datetime(2024, 3, 9),
         "departure_ts": datetime(2024, 3, 12)} for g in (1, 2)]))
    grid = frontdesk.room_grid(rooms, guests, DAY)
    assert grid.count() == 2
    assert frontdesk.room_grid_summary(grid).first()["rows"] == 2


def test_rack_name_falls_back_to_latest_covering_stay(spark):
    rooms = conform(frame(spark, "rooms", [{"room_id": 1, "room_no": "101", "status": 0}]))
    guests = frame(spark, "guests", [])
    stays = conform(frame(spark, "stays", [
        {"stay_id": 10, "reservation_id": 1, "room_id": 1, "arrival_ts": datetime(2024, 3, 8), "departure_ts": datetime(2024, 3, 10), "status": "open"},
        {"stay_id": 11, "reservation_id": 2, "room_id": 1, "arrival_ts": datetime(2024, 3, 10), "departure_ts": datetime(2024, 3, 12), "status": "open"},
    ]))
    rsv = conform(frame(spark, "reservations", [{"reservation_id": 1, "name": "Leaving Party"},
                                                {"reservation_id": 2, "name": "Arriving Party"}]))
    r = frontdesk.room_rack(rooms, guests, stays, rsv, bills(spark, []), DAY).first()
    assert r["guest_name"] == "Arriving Party" and r["status_label"] == "Occupied"


def TS_(m):
    return datetime(2024, 3, 10, 8, 0, (m or 0))


def test_folio_first_room_and_extra_day(spark):
    mb = conform(frame(spark, "master_bills", [{"master_bill_id": 7, "room_list": " 101, 102", "arrival_ts": datetime(2024, 3, 8),
                                                "departure_ts": datetime(2024, 3, 10)}]))
    rows = [{"bill_no": "P1", "bill_ts": datetime(2024, 3, 11, 9), "code": "RES", "room_no": "101", "total": D(10)},
            {"bill_no": "P2", "bill_ts": datetime(2024, 3, 12, 9), "code": "RES", "room_no": "101", "total": D(20)},
            {"bill_no": "P3", "bill_ts": datetime(2024, 3, 9, 9), "code": "RES", "room_no": "102", "total": D(30)},
            {"bill_no": "P4", "bill_ts": datetime(2024, 3, 9, 9), "code": "RC", "room_no": "101", "total": D(40), "fx_rate": D(0)}]
    nights = conform(frame(spark, "bill_nights", [{"master_bill_id": 7, "guest_id": 1, "room_no": "101",
                                                   "bill_ts": datetime(2024, 3, 9, 8), "total": D(50), "fx_rate": None}]))
    lines = [(r["line_no"], r["source"], r["amount"]) for r in master_folio(mb, bills(spark, rows), nights).orderBy("line_no").collect()]
    assert lines == [(1, "posting", Decimal("0.00")), (2, "night", Decimal("50.00")), (3, "posting", Decimal("10.00"))]


def ledger_tables(spark, with_payroll=True):
    acc = [("300015", "E", "300000"), ("300016", "E", "300000"), ("310", "E", "300015"), ("320", "E", "300016"),
           ("321", "E", "320"), ("330", "E", None), ("400001", "I", "400000"), ("400016", "I", "400000")]
    accounts = conform(frame(spark, "accounts", [{"code": c, "name": f"Made-up {c}", "type": t, "parent_code": p} for c, t, p in acc]))
    lines = [("V1", "400001", "CR", 1000), ("V1", "400001", "DR", 100), ("V2", "400016", "CR", 50), ("V2", "310", "DR", 200),
             ("V3", "321", "DR", 300), ("V3", "330", "DR", 40), ("V4", "321", "DR", 999)]
    gl = conform(frame(spark, "gl_lines", [{"voucher_no": v, "account_code": a, "side": s, "amount": D(x)} for v, a, s, x in lines]))
    in_range = datetime(2024, 9, 1)
    store = conform(frame(spark, "store_transactions", [{"voucher_no": "V1", "txn_ts": in_range}, {"voucher_no": "V1", "txn_ts": in_range},
                                                        {"voucher_no": "V2", "txn_ts": in_range}]))
    journal = conform(frame(spark, "journal_vouchers", [{"voucher_no": "V1", "entry_ts": in_range}, {"voucher_no": "V3", "entry_ts": in_range}]))
    payroll = spark.createDataFrame([("Front Office", in_range, D(100))], "department string, pay_ts timestamp_ntz, amount decimal(18,2)")
    return accounts, gl, store, journal, (payroll if with_payroll else None)


class _Tables:
    def __init__(self, spark, accounts, gl, store, journal, payroll, bills_df):
        self.accounts, self.gl_lines, self.store_transactions, self.journal_vouchers = accounts, gl, store, journal
        self._payroll, self.bills = payroll, bills_df

    def optional(self, name):
        return self._payroll if name == "payroll" else None


def test_profit_and_loss_small_ledger(spark):
    accounts, gl, store, journal, payroll = ledger_tables(spark)
    t = _Tables(spark, accounts, gl, store, journal, payroll, bills(spark, []))
    r = finance.profit_and_loss(spark, t, date(2025, 6, 30)).first()
    assert r["gl_revenue"] == 950 and r["operational_income"] == 900 and r["below_line_income"] == 50
    assert (r["direct"], r["indirect"], r["other_expenses"], r["payroll"]) == (300, 200, 40, 100)
    assert r["total_expenses"] == 640 and r["net_profit"] == 310


def test_missing_payroll_counts_zero(spark):
    accounts, gl, store, journal, _ = ledger_tables(spark, with_payroll=False)
    t = _Tables(spark, accounts, gl, store, journal, None, bills(spark, []))
    r = finance.profit_and_loss(spark, t, date(2025, 6, 30)).first()
    assert r["payroll"] == 0 and r["total_expenses"] == 540
    tot = ledger.payroll_by_department(None, date(2024, 7, 17), date(2025, 6, 30), spark).collect()
    assert [(x["department"], x["amount"]) for x in tot] == [("TOTAL", 0)]


def test_dated_lines_count_once(spark):
    accounts, gl, store, journal, _ = ledger_tables(spark)
    act = {r["code"]: r for r in ledger.gl_activity(gl, accounts, store, journal, date(2024, 7, 17), date(2025, 6, 30)).collect()}
    assert act["400001"]["credits"] == 1000 and act["400001"]["net"] == 900
    assert "V4" not in [r["voucher_no"] for r in gl.join(store, "voucher_no", "left_semi").collect()]
    assert act["321"]["net"] == 300  # V4 is dated nowhere


def test_all_time_balances(spark):
    accounts, gl, *_ = ledger_tables(spark)
    bal = {r["code"]: r["balance"] for r in ledger.account_balance(gl, accounts).collect()}
    assert bal["321"] == 1299 and bal["400001"] == -900 and bal["300015"] == 0


def test_expense_walk_depth_and_cycles(spark):
    chain = [("C0", "300016")] + [(f"C{i}", f"C{i - 1}") for i in range(1, 12)]
    rows = chain + [("Y1", "Y2"), ("Y2", "Y1"), ("O1", "NOPE")]
    accounts = conform(frame(spark, "accounts", [{"code": c, "name": c, "type": "E", "parent_code": p} for c, p in rows]))
    cats = {r["code"]: r["category"] for r in ledger.expense_categories(accounts, Site()).collect()}
    assert cats["C9"] == "DIRECT"  # ten steps up reach the root
    assert cats["C10"] == "OTHER"  # eleven steps are too many
    assert cats["Y1"] == "OTHER" and cats["O1"] == "OTHER"


def test_opening_balance_sign(spark):
    accounts = conform(frame(spark, "accounts", [
        {"code": "1", "name": "Cash A", "type": "A", "opening_balance": D(100), "opening_side": "CR"},
        {"code": "2", "name": "petty cash", "type": "A", "opening_balance": D(100), "opening_side": None},
        {"code": "3", "name": "Bank", "type": "A", "opening_balance": D(100)}]))
    empty = frame(spark, "gl_lines", [])
    bal = {r["code"]: r["opening"] for r in ledger.cash_account_balances(
        empty, accounts, frame(spark, "store_transactions", []), frame(spark, "journal_vouchers", []),
        date(2024, 7, 17), date(2025, 6, 30)).collect()}
    assert bal == {"1": Decimal("-100.00"), "2": Decimal("100.00")}


def test_conform_is_idempotent_and_trims_all_white_space(spark):
    raw = frame(spark, "bills", [{"bill_no": "  X1\t", "bill_ts": datetime(2024, 1, 1), "code": " rc　",
                                  "guest_name": "\tMade-up  Name ", "room_no": "   "}])
    once = conform(raw)
    r = once.first()
    assert (r["bill_no"], r["code"], r["guest_name"], r["room_no"]) == ("X1", "RC", "Made-up  Name", "")
    assert once.collect() == conform(once).collect()
