"""Reports on small made-up tables, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

from innledger.config import ReportWindow
from innledger.functions.calendar import stand_in_bs_months
from innledger.operators import books, calendar_ops, dining, frontdesk, ledger, occupancy, revenue, roomplan

from .rows import D, frame


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_first_audit_run_of_a_day_counts(spark):
    at = lambda day, hour: datetime(2025, 5, day, hour)
    audit = frame(spark, "night_audit", [
        dict(audit_ts=at(1, 3), occupied=9, arrivals=9, pax=9),
        dict(audit_ts=at(1, 1), occupied=0, arrivals=4, pax=7),  # earlier, so this one; 0 rooms fall back to arrivals
        dict(audit_ts=at(2, 1), occupied=5, arrivals=None, pax=None),
        dict(audit_ts=at(2, 1), occupied=5, arrivals=None, pax=None),  # a second run at the same time
        dict(audit_ts=at(4, 1), occupied=None, arrivals=None, pax=3),
    ])
    window = ReportWindow(date(2025, 5, 1), date(2025, 5, 5), date(2025, 5, 5))
    assert [r[1:] for r in rows(occupancy.audit_snapshot(spark, audit, window))] == [
        (4, 7, 0, 0), (0, 0, 7, 4), (0, 0, 0, 5), (0, 3, 0, 0), (0, 0, 3, 0)]


def test_impossible_and_future_dates_are_flagged(spark):
    dates = spark.createDataFrame(
        [(2081, 1, 1), (2081, 13, 1), (2081, 0, 1), (2081, 1, 0), (2081, 1, 33), (2081, None, 1), (1900, 1, 1), (2082, 1, 2)],
        "bs_year int, bs_month int, bs_day int")
    found = [r[3:] for r in rows(calendar_ops.bs_to_ad(dates, stand_in_bs_months(spark), date(2025, 4, 14)))]
    assert found == [(date(2024, 4, 14), None)] + [(None, "invalid")] * 6 + [(date(2025, 4, 15), "future")]


def test_recent_bills_show_a_missing_rate_as_one(spark):
    bill = lambda no, day, **more: dict(bill_no=no, bill_ts=datetime(2025, *day), total=D("10.05"), **more)
    bills = frame(spark, "bills", [
        bill("old", (3, 31)), bill("first", (4, 1), fx_rate=D(0), code="RC"), bill("void", (5, 1), is_void=True),
        bill("usd", (5, 2), fx_rate=D("130.5"), currency="USD"), bill("later", (7, 2), fx_rate=None)])
    found = revenue.recent_bills(bills, date(2025, 6, 30), 90).select("bill_no", "description", "fx_rate", "amount_home")
    assert rows(found) == [
        ("later", "", D(1), D("10.05")), ("usd", "", D("130.5"), Decimal("1311.52")), ("first", "RC", D(1), D("10.05"))]


def test_lines_of_a_voucher_dated_twice_count_once(spark):
    store = frame(spark, "store_transactions", [dict(voucher_no="V1", txn_ts=datetime(2025, 1, d)) for d in (1, 2)]
                  + [dict(voucher_no="V2", txn_ts=datetime(2023, 1, 1))])
    accounts = frame(spark, "accounts", [dict(code="1", name="a", type="A"), dict(code="2", name="b", type="E")])
    line = lambda voucher, account, side, amount: dict(voucher_no=voucher, account_code=account, side=side, amount=D(amount))
    lines = frame(spark, "gl_lines", [
        line("V1", "1", "DR", 5), line("V1", "1", "DR", 5), line("V1", "1", "CR", None), line("V1", "9", "CR", 1),
        line("V2", "2", "DR", 7), line("V1", "2", "CR", 10)])
    found = ledger.gl_by_account_type(lines, accounts, store, date(2024, 7, 17), date(2025, 6, 30))
    assert rows(found) == [("A", 1, 3, D(10), D(0)), ("E", 1, 1, D(0), D(10))]


def test_free_rooms_of_each_type(spark):
    types = spark.createDataFrame([(1, 1, "DLX"), (2, 2, "STD")], "type_id long, seq int, code string")
    rooms = frame(spark, "rooms", [
        dict(room_id=1, room_no="1", type_ref="1", status=1), dict(room_id=2, room_no="2", type_ref="1", status=3),
        dict(room_id=3, room_no="3", type_ref="2"), dict(room_id=4, room_no="4", type_ref="8", status=0)])
    stay = lambda i, first, last, **more: dict(
        stay_id=i, reservation_id=1, status="OPEN", arrival_ts=datetime(2025, 6, first), departure_ts=datetime(2025, 6, last), **more)
    stays = frame(spark, "stays", [
        stay(1, 27, 30, room_type="DLX"), stay(2, 28, 30, room_type="DLX", room_id=1), stay(3, 29, 30),
        stay(4, 29, 30, room_type="STD") | {"status": "X"}, stay(5, 28, 28, room_type="STD"), stay(6, 20, 29, room_type="OLD")])
    found = roomplan.room_availability(stays, rooms, types, date(2025, 6, 28)).orderBy("night", "room_type")
    assert [(r[0].day, *r[1:]) for r in found.collect()] == [
        (28, "", 1, 0, 1), (28, "DLX", 1, 2, -1), (28, "OLD", 0, 1, -1), (28, "STD", 1, 0, 1),
        (29, "", 1, 1, 0), (29, "DLX", 1, 2, -1), (29, "OLD", 0, 0, 0), (29, "STD", 1, 0, 1)]


def test_accounts_include_all_below_them_once(spark):
    account = lambda code, parent, opening=0, side=None: dict(
        code=code, name=code, type="A", parent_code=parent, opening_balance=D(opening), opening_side=side)
    accounts = frame(spark, "accounts", [
        account("1", None, 100), account("2", "1", 30, "CR"), account("3", "2"), account("4", "unknown", 1),
        account("5", "6", 2), account("6", "5", 3)])  # the last two lie below each other
    lines = frame(spark, "gl_lines", [dict(voucher_no="v", account_code="3", side=s, amount=D(a)) for s, a in (("DR", 9), ("CR", 2))])
    found = {r.code: (r.own, r.below, r.total) for r in books.balance_sheet(spark, lines, accounts).collect()}
    assert found == {"1": (100, 2, 77), "2": (-30, 1, -23), "3": (7, 0, 7), "4": (1, 0, 1), "5": (2, 1, 5), "6": (3, 1, 5)}


def test_dishes_of_a_sitting_pair_once(spark):
    menu = spark.createDataFrame([(1, "Tea"), (2, "Tea"), (3, "Rice"), (4, ""), (5, "Soup")], "menu_id long, name string")
    items = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 3), (2, 1), (2, 4), (3, 5), (4, 3), (5, 9)], "cover_id long, menu_id long")
    # Four sittings have a named dish; tea and rice are in two each, once together.
    assert rows(dining.dish_pairs(spark, items, menu)) == [("Rice", "Tea", 1, 0.25, 1.0)]


def test_movements_of_a_day(spark):
    stay = lambda i, first, last, **more: dict(
        stay_id=i, reservation_id=7, status="OPEN", arrival_ts=datetime(2025, 5, first, 14), departure_ts=last and datetime(2025, 5, last), **more)
    stays = frame(spark, "stays", [
        stay(1, 1, 2, checked_in=False), stay(2, 1, 1, checked_in=True), stay(3, 2, None), stay(4, 2, 9, checked_in=False) | {"reservation_id": 8},
        stay(5, 1, 2, checked_in=False) | {"status": "CLOSED"}, stay(6, 1, 2) | {"status": None}])
    bookings = frame(spark, "reservations", [dict(reservation_id=7)])
    window = ReportWindow(date(2025, 5, 1), date(2025, 5, 3), date(2025, 5, 3))
    assert [r[1:] for r in rows(frontdesk.open_movements(spark, stays, bookings, window))] == [(2, 1), (1, 1), (0, 0)]
    assert [r[1:] for r in rows(frontdesk.expected_movements(spark, stays, window))] == [(2, 1), (1, 2), (0, 0)]
