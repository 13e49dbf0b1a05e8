"""Registrations merged into guest profiles, on made-up guests."""

from datetime import datetime

from innledger.operators import profiles
from innledger.operators.profiles import guest_profiles, with_profile_id

from .rows import D, frame

BOOKINGS = [dict(reservation_id=1, email="Mira@example.org"), dict(reservation_id=2, email="mira@example.org"), dict(reservation_id=3)]


def guest(i, name, passport=None, nationality=None, country=None, **more):
    ts = datetime(2025, 1, 1 + i % 20)
    return dict(guest_id=i, name=name, passport_no=passport, nationality=nationality, country=country,
                arrival_ts=ts, departure_ts=ts.replace(month=2), **more)


def groups(spark, guests):
    found = {}
    for r in with_profile_id(spark, frame(spark, "guests", guests), frame(spark, "reservations", BOOKINGS)).collect():
        found.setdefault(r.profile_id, []).append(r.guest_id)
        assert r.profile_id in {g["guest_id"] for g in guests}
    return sorted(sorted(g) for g in found.values())


def test_one_letter_and_the_order_of_words_may_differ(spark):
    same = [guest(1, "Mira Solen", "P-1"), guest(2, "solen,  MIRA", "p1"), guest(3, "Mia Solen", "P1"), guest(4, "Mirra Solen", "P1"),
            guest(5, "Mria Solen", "P1"), guest(6, "Zira Solen", "P1"), guest(7, "MiraSolen", "P1")]
    other = [guest(11, "Tam Okuri", "P1"), guest(12, "Mira Solen", "P2"), guest(13, "Mira Solen")]
    assert groups(spark, same + other) == [[1, 2, 3, 4, 5, 6, 7], [11], [12], [13]]


def test_chains_of_spellings_are_followed(spark):
    names = ["abcdefgh ij"[:11 - k] + "x" * k for k in range(9)]
    guests = [guest(10 + (5 * k) % 9, name, "P1") for k, name in enumerate(names)]
    assert groups(spark, guests) == [list(range(10, 19))]


def test_missing_passports_join_the_only_match(spark):
    guests = [
        guest(1, "Mira Solen", "P1", "Nepali"), guest(2, "Mira Solen", None, "Nepali"), guest(3, "Mira Solem", None, "Nepali"),
        guest(4, "Mira Solen", None, "Indian"),  # from elsewhere
        guest(5, "Tam Okuri", "P5", "Thai"), guest(6, "Tam Okuri", "P6", "Thai"), guest(7, "Tam Okuri", None, "Thai"),  # either of two
        guest(8, "Ana Bell", None, "Thai", "Laos"), guest(9, "Bell Ana", None, None, "Laos"),
        guest(10, None, "P5"), guest(12, None, "P0"), guest(13, None), guest(14, " "), guest(15, None, "P1"),
    ]
    assert groups(spark, guests) == [[1, 2, 3, 15], [4], [5, 10], [6], [7], [8, 9], [12], [13], [14]]


def test_an_email_address_outlives_a_passport(spark):
    guests = [guest(1, "Mira Solen", "P1", reservation_id=1), guest(2, "Mira Solen", "P2", reservation_id=2),
              guest(3, "Joris Solen", "P3", reservation_id=2), guest(4, "Mira Solen", "P4", reservation_id=3)]
    assert groups(spark, guests) == [[1, 2], [3], [4]]


def test_profiles_sum_up_all_stays(spark):
    guests = [guest(1, "Mira Solen", "P1", balance=D("1.50")), guest(2, "Mira Solem", "P1"), guest(3, "Mira Solen", "P1", balance=D(2)),
              guest(4, "x" * 5000, "P9"), guest(5, "x" * 5000, "P9"), guest(6, "x" * 4999, "P9")]
    found = guest_profiles(spark, frame(spark, "guests", guests), frame(spark, "reservations", BOOKINGS)).orderBy("profile_id").collect()
    assert [(r.profile_id, r.registrations) for r in found] == [(1, 3), (4, 2), (6, 1)]
    mira = found[0]
    assert (mira.name, mira.passport_no, mira.nights, mira.balance) == ("Mira Solen", "P1", 93, D("3.50"))
    assert (mira.first_arrival.day, mira.last_departure.day) == (2, 4)
    empty = guest_profiles(spark, frame(spark, "guests", []), frame(spark, "reservations", []))
    assert empty.count() == 0


def test_no_table_of_guests_is_broadcast(spark, monkeypatch):
    """Neither in the rounds of linking, whose tables are written, nor in what is read from them."""
    plan, written = (lambda df: df._jdf.queryExecution().executedPlan().toString()), []
    write = profiles.materialize
    monkeypatch.setattr(profiles, "materialize", lambda s, df, name: (written.append(plan(df)), write(s, df, name))[1])
    guests = frame(spark, "guests", [guest(1, "Mira Solen", "P1", "Nepali"), guest(2, "Mira Solem", None, "Nepali")])
    found = plan(with_profile_id(spark, guests, frame(spark, "reservations", BOOKINGS)))
    assert len(written) > 3 and not [p for p in [*written, found] if "Broadcast" in p]
