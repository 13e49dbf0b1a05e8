"""Builders of small made-up hotel tables for rule tests (all names and figures are invented)."""

from datetime import date, datetime
from decimal import Decimal

from innledger.sources.schemas import TABLE_SCHEMAS


def D(x):
    return None if x is None else Decimal(str(x))


def frame(spark, name, rows: list[dict]):
    """A DataFrame with the table's declared schema; missing columns are NULL."""
    fields = [f.name for f in TABLE_SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLE_SCHEMAS[name])


DAY = date(2024, 3, 10)
TS = datetime(2024, 3, 10, 20, 0)


def one_day_of_postings():
    """Ten postings of one day covering voids, currencies, NULL rates and codes."""
    base = {"bill_ts": TS, "bill_no": "B"}
    rows = [
        ("RC", "101", "NRS", 1, 5000, 500, 6215, 0, None),
        ("RC", "102", "USD", 130, 40, 5, 50, 0, False),
        ("RC", None, None, 2, 1000, None, 1130, 0, False),
        ("RC", "103", "NRS", 1, 9999, 0, 9999, 1, True),
        ("RES", "102", "USD", 130, None, None, 10, 1, None),
        ("BAR", None, "NRS", None, None, None, 300, 2, False),
        ("MBAR", "101", "NRS", 1, None, None, 200, 0, False),
        ("MIS", "101", "NRS", 1, None, None, 70, 0, False),
        ("ACR", None, "NRS", 1, None, None, 900, 1, False),
        (None, "101", "NRS", 1, None, None, 25, 0, False),
    ]
    out = []
    for i, (code, room, cur, fx, rc, plan, tot, mode, void) in enumerate(rows):
        out.append(dict(base, bill_no=f"B{i}", code=code, room_no=room, currency=cur, fx_rate=D(fx),
                        room_charge=D(rc), plan_amount=D(plan), total=D(tot), pay_mode=mode, is_void=void))
    return out
