"""Guests counted from daily sketches against exact sets."""

from datetime import date, datetime, timedelta

from innledger import jobs
from innledger.operators.guest_counts import distinct_guests, summarise_guests

from .rows import frame


def test_counts_are_close_to_exact_ones(spark, small_dir):
    found = {(r.day, r.length): r.guests for r in jobs.distinct_guests_job(spark, small_dir).collect()}
    assert len(found) == 3 * ((date(2025, 6, 30) - date(2023, 7, 1)).days + 1)
    stays = []
    for g in jobs._tables(spark, small_dir).guests.select("guest_id", "passport_no", "arrival_ts", "departure_ts").collect():
        stays.append(((g.passport_no or "").upper() or g.guest_id, g.arrival_ts.date(), g.departure_ts.date()))
    errors = []
    for day in (date(2023, 7, 1), date(2024, 2, 29), date(2025, 6, 30)):
        for length in (7, 30, 365):
            first = day - timedelta(days=length - 1)
            exact = len({who for who, a, b in stays if a <= b and a <= day and b >= first})
            errors.append(abs(found[day, length] - exact) / max(exact, 20))
    assert max(errors) <= 0.05


def test_guests_count_once_in_a_period(spark, tmp_path):
    """Made-up registrations: one passport in two spellings, two without one, and one that leaves before it comes."""
    at = lambda day: datetime(2025, 1, day, 14)
    rows = [(1, "ab1", 1, 2), (2, "AB1", 4, 4), (3, None, 4, 5), (4, " ", 5, 5), (5, "x", 7, 6), (6, "long", 1, 31)]
    guests = frame(spark, "guests", [dict(guest_id=i, passport_no=p and p.strip(), arrival_ts=at(a), departure_ts=at(b)) for i, p, a, b in rows])
    summarise_guests(guests, f"{tmp_path}/days", date(2024, 12, 1), date(2025, 1, 10))
    found = distinct_guests(spark, f"{tmp_path}/days", date(2024, 12, 31), date(2025, 1, 7), (1, 3, 5)).collect()
    assert [tuple(r.guests for r in found if r.length == n) for n in (1, 3, 5)] == [
        (0, 2, 2, 1, 3, 3, 1, 1), (0, 2, 2, 2, 3, 4, 4, 3), (0, 2, 2, 2, 3, 4, 4, 4),
    ]
