"""Room planning and the close of the books on made-up rows, by hand-computed results and laws."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from innledger import jobs
from innledger.operators import books, roomplan

from .rows import D, frame

AS_OF = date(2025, 6, 30)
TYPES = "type_id bigint, seq int, name string, code string"


def day(n):
    return datetime(2025, 7, 1) + timedelta(days=n)


def stay(i, a, b, room=None, kind="STD", status="OPEN", **more):
    return dict(stay_id=i, reservation_id=i, room_id=room, room_type=kind, arrival_ts=day(a), departure_ts=b and day(b), status=status, **more)


@pytest.fixture
def rooms(spark):
    return frame(spark, "rooms", [
        dict(room_id=1, room_no="101", status=0, type_ref="1"), dict(room_id=2, room_no="102", status=None, type_ref="1"),
        dict(room_id=3, room_no="103", status=3, type_ref="1"), dict(room_id=4, room_no="104", status=1, type_ref="attic"),
    ])


def test_rooms_are_proposed_only_where_free(spark, rooms):
    types = spark.createDataFrame([(1, 1, "Standard", "STD"), (2, 2, "Suite", "SUI")], TYPES)
    stays = frame(spark, "stays", [
        stay(1, 0, 5, room=1), stay(2, 2, 4), stay(3, 4, 6), stay(4, 3, 5), stay(5, 5, 7), stay(6, 1, 2, kind="SUI"),
        stay(7, 0, 9, kind=None), stay(8, 2, 2), stay(9, 2, 3, status="X"), stay(10, 2, None),
    ])
    rows = {r.stay_id: r.room_id for r in roomplan.assign_rooms(spark, stays, rooms, types, AS_OF).collect()}
    assert rows == {2: 2, 3: 2, 4: None, 5: 1, 6: None, 7: 4}


@pytest.mark.parametrize("group_rows", [20_000, 15])
def test_proposals_leave_no_suitable_room_free(spark, small_dir, group_rows):
    t = jobs._tables(spark, small_dir)
    types = t.optional("room_types")
    found = roomplan.assign_rooms(spark, t.stays, t.rooms, types, AS_OF, group_rows).collect()
    live = {r.stay_id: r for r in t.stays.filter("status <> 'X'").collect()}
    codes = {}
    for r in roomplan.room_codes(t.rooms, types).collect():
        codes.setdefault(r.room_id, set()).add(r.code)
    nights = lambda s: {s.arrival_ts.date() + timedelta(days=i) for i in range((s.departure_ts.date() - s.arrival_ts.date()).days)} if s.departure_ts else set()
    taken = Counter((s.room_id, n) for s in live.values() if s.room_id for n in nights(s))
    placed = Counter((r.room_id, n) for r in found if r.room_id for n in nights(live[r.stay_id]))
    assert len(found) == len({r.stay_id for r in found}) > 50
    assert max(placed.values()) == 1 and not set(placed) & set(taken)
    for r in found:
        s = live[r.stay_id]
        suitable = [k for k, c in codes.items() if s.room_type is None or s.room_type in c]
        if r.room_id:
            assert r.room_id in suitable
        else:
            assert all(any((k, n) in taken or (k, n) in placed for n in nights(s)) for k in suitable)


def test_clashes_need_a_common_night(spark, rooms):
    stays = frame(spark, "stays", [stay(1, 0, 2, 1), stay(2, 2, 4, 1), stay(3, 3, 5, 1), stay(4, 3, 5, 1, status="X"), stay(5, 3, 4, 9), stay(6, 3, 4, 9)])
    (row,) = roomplan.double_bookings(stays, rooms).collect()
    assert (row.room_no, row.night, row.stays, row.stay_ids) == ("101", day(3).date(), 2, [2, 3])


def test_midnight_charge_settles_the_night_before(spark, rooms):
    start = datetime(2024, 3, 10, 14)
    stays = frame(spark, "stays", [dict(stay_id=1, reservation_id=1, room_id=1, arrival_ts=start, departure_ts=start + timedelta(days=3), status="OPEN", checked_in=True, rate=D(90))])
    bills = frame(spark, "bills", [
        dict(bill_no="a", bill_ts=datetime(2024, 3, 11), code="RC", room_no="101"),
        dict(bill_no="b", bill_ts=datetime(2024, 3, 11, 23), code="RC", room_no="101", is_void=True),
    ])
    nights = frame(spark, "bill_nights", [dict(master_bill_id=1, guest_id=1, room_no="101", bill_ts=datetime(2024, 3, 12, 23, 59, 59))])
    (row,) = roomplan.missing_room_charges(stays, rooms, bills, nights).collect()
    assert tuple(row) == ("101", date(2024, 3, 11), 1, 90)


def test_faulty_vouchers_are_set_aside_with_reasons(spark, tmp_path):
    line = lambda v, a, s, x: dict(voucher_no=v, account_code=a, side=s, amount=D(x))
    gl = frame(spark, "gl_lines", [
        line("V1", "1", "DR", 5), line("V1", "2", "CR", 5), line("V2", "1", "DR", 5), line("V2", "9", None, 3),
        line("V3", "1", "DR", None), line("V4", "1", "DR", 7), line("V4", "2", "CR", 7),
    ])
    accounts = frame(spark, "accounts", [dict(code="1", name="a", type="A"), dict(code="2", name="b", type="A")])
    store = frame(spark, "store_transactions", [dict(voucher_no=v, txn_ts=datetime(2024, m, 5)) for v, m in (("V1", 3), ("V1", 2), ("V2", 1), ("V4", 4))])
    trial = books.ledger_close(spark, gl, accounts, store, frame(spark, "journal_vouchers", []), str(tmp_path / "close"))
    got = {(r.month.month, r.account_code): (r.debits, r.credits, r.lines, r.balance) for r in trial.collect()}
    assert got == {(2, "1"): (5, 0, 1, 5), (2, "2"): (0, 5, 1, -5), (4, "1"): (7, 0, 1, 12), (4, "2"): (0, 7, 1, -12)}
    aside = {r.voucher_no: r.reasons for r in spark.read.parquet(str(tmp_path / "close/set_aside")).collect()}
    assert aside == {"V2": ["line without side", "unknown account", "debits and credits differ"], "V3": ["no day", "line without amount"]}


def test_postings_imported_again_change_only_the_repeats(spark, small_dir, tmp_path):
    bills = jobs._tables(spark, small_dir).bills
    rows = lambda df: {r.month: r.asDict() for r in df.collect()}
    before, after = rows(books.clean_postings(spark, bills, str(tmp_path / "a"))), rows(books.clean_postings(spark, bills.union(bills), str(tmp_path / "b")))
    for month, r in before.items():
        assert r["rows_read"] == r["repeats"] + r["set_aside"] + r["kept"]
        assert after[month] == r | {"rows_read": 2 * r["rows_read"], "repeats": r["repeats"] + r["rows_read"]}
    aside = spark.read.parquet(str(tmp_path / "a/outcome=set_aside"))
    assert aside.filter(F.col("reason").isNull()).count() == 0 < aside.count()
