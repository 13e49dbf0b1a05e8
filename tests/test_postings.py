"""Forecast, search index, exchange rates, actual stays and revenue cube: laws and hand-computed rows."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from innledger import jobs
from innledger.functions.conform import conform
from innledger.operators import books, forecast, occupancy, revenue
from .rows import D, frame


def test_forecast_beats_last_week_and_its_range_holds(spark, small_dir):
    bills = jobs._tables(spark, small_dir).bills
    rows = forecast.room_forecast(spark, bills, date(2025, 6, 30)).collect()
    assert len({(r.issued, r.day) for r in rows}) == len(rows) == 27 * 7
    sold = {r.day: r.rc_rooms for r in jobs.daily_occupancy_job(spark, small_dir).collect()}
    assert all(r.actual == sold.get(r.day) and 0 <= r.low <= r.rooms <= r.high for r in rows)
    past = [r for r in rows if r.actual is not None]
    error = sum(abs(r.rooms - r.actual) for r in past) / len(past)
    assert error < sum(abs(sold[r.day - timedelta(days=7)] - r.actual) for r in past) / len(past)
    assert sum(r.low <= r.actual <= r.high for r in past) >= 0.8 * len(past)
    assert sum(r.high - r.low for r in past) <= 6 * error * len(past)
    # Later postings don't change a forecast.
    issue = date(2025, 6, 2)
    then = forecast.room_forecast(spark, bills.filter("bill_ts < '2025-06-03'"), issue, past_issues=1).collect()
    known = lambda rs: {(r.day, r.rooms, r.low, r.high) for r in rs if r.issued == issue}
    assert known(then) == known(rows) and len(known(then)) == 7


def test_forecast_of_a_steady_week(spark):
    """Made-up hotel: as many rooms as the weekday's number, every week."""
    day = date(2025, 3, 31)
    rows = [dict(bill_no="b", code="RC", room_no=str(k), bill_ts=datetime(2025, 3, 31, 22) - timedelta(days=i))
            for i in range(400) for k in range((day - timedelta(days=i)).isoweekday())]
    found = forecast.room_forecast(spark, frame(spark, "bills", rows), day, past_issues=0).collect()
    assert [(r.day.isoweekday(), r.rooms, r.low, r.high, r.actual) for r in found] == [(k, k, k, k, None) for k in (2, 3, 4, 5, 6, 7, 1)]


def test_last_earlier_rate_counts(spark, tmp_path):
    at = lambda day, hour, minute=0: datetime(2025, 1, day, hour, minute)
    rows = [
        ("a", at(1, 9), "USD", None, 10), ("r1", at(1, 10), "USD", 130, 1), ("b", at(1, 10), "USD", 0, 10), ("c", at(1, 10, 1), "USD", None, 10),
        ("r2", at(1, 10, 30), "USD", 131, 1), ("r3", at(1, 10, 30), "USD", 133, 1), ("d", at(5, 0), "USD", None, "0.02"), ("e", at(5, 0), "EUR", None, 10),
        ("f", at(5, 0), "NRS", None, 10), ("g", at(5, 0), None, None, 10), ("h", at(5, 0), "USD", None, None), ("c", at(1, 10, 1), "USD", None, 10),
    ]
    bills = frame(spark, "bills", [dict(bill_no=n, bill_ts=t, currency=c, fx_rate=D(r), total=D(x), is_void=n == "r3") for n, t, c, r, x in rows])
    found = books.fill_exchange_rates(spark, bills, f"{tmp_path}/rated")
    rated = sorted((r.bill_no, r.rate and int(r.rate), r.rate_ts, r.home_total) for r in found.collect())
    c = ("c", 130, at(1, 10), Decimal(1300))
    assert rated == [
        ("a", None, None, None), ("b", None, None, None), c, c, ("d", 133, at(1, 10, 30), Decimal("2.66")), ("e", None, None, None), ("h", 133, at(1, 10, 30), None),
    ]
    written = spark.read.parquet(f"{tmp_path}/rated")
    assert written.count() == len(rows) and set(bills.columns) < set(written.columns)
    assert {r.bill_no for r in written.filter("fx_rate is null").collect()} == {"a", "b", "e", "f", "g"}


def test_a_missing_night_splits_a_stay(spark):
    came, leaves = datetime(2025, 1, 1, 14), datetime(2025, 1, 4)
    night = lambda day, hour=23, **other: dict(dict(bill_no="b", code="RC", room_no="101", arrival_ts=came, departure_ts=leaves, bill_ts=datetime(2025, 1, day, hour)), **other)
    rows = [night(1), night(1), night(3, 0), night(3, departure_ts=None), night(5), night(6, is_void=True), night(7, arrival_ts=None, departure_ts=None),
            night(8, room_no="999"), night(8, room_no=" "), night(8, room_no=None), night(8, code="RES")]
    found = {(r.arrival_date, r.first_night): tuple(r)[3:] for r in occupancy.actual_stays(conform(frame(spark, "bills", rows))).collect()}
    d = lambda day: date(2025, 1, day)
    assert found == {(d(1), d(1)): (3, d(4), d(4), 0), (d(1), d(5)): (1, d(6), d(4), 2), (None, d(7)): (1, d(8), None, None)}


def test_subtotals_equal_their_parts(spark, odd_dir):
    cube = revenue.revenue_cube(jobs._tables(spark, odd_dir).bills).collect()
    names, flags = ["month", "code", "currency", "pay_mode"], ["all_months", "all_codes", "all_currencies", "all_modes"]
    sums = {tuple((r[f], r[n]) for n, f in zip(names, flags)): (r.rows, r.amount) for r in cube}
    assert len(sums) == len(cube)
    for k in range(4):
        parts = {}
        for key, (rows, amount) in sums.items():
            if not key[k][0]:
                whole = (*key[:k], (True, None), *key[k + 1 :])
                n, total = parts.get(whole, (0, 0))
                parts[whole] = (n + rows, total + amount)
        assert parts and all(sums[whole] == part for whole, part in parts.items())
    assert any((False, None) in key for key in sums)  # rows without a value stand apart from subtotals
