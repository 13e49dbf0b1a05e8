"""Declared schemas of the twelve hotel tables.

The source database declares no DDL, so these are fixed here and checked on every load: a missing
column or a different type fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(10, 4)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bills": _schema(
        ("bill_no", S), ("bill_ts", TS), ("code", S), ("room_no", S), ("total", MONEY),
        ("room_charge", MONEY), ("plan_amount", MONEY), ("currency", S), ("fx_rate", RATE),
        ("vat", MONEY), ("tax", MONEY), ("discount", MONEY), ("comp_amount", MONEY),
        ("cash_amount", MONEY), ("credit_amount", MONEY), ("food_amount", MONEY),
        ("beverage_amount", MONEY), ("pay_mode", I), ("receipt_no", S), ("guest_name", S),
        ("customer_name", S), ("is_void", B), ("nights", I), ("arrival_ts", TS),
        ("departure_ts", TS),
    ),
    "bill_nights": _schema(
        ("master_bill_id", L), ("guest_id", L), ("room_no", S), ("bill_ts", TS), ("plan", S),
        ("room_type", S), ("total", MONEY), ("room_charge", MONEY), ("vat", MONEY),
        ("fx_rate", RATE), ("is_void", B),
    ),
    "master_bills": _schema(
        ("master_bill_id", L), ("room_list", S), ("arrival_ts", TS), ("departure_ts", TS),
    ),
    "rooms": _schema(
        ("room_id", L), ("room_no", S), ("status", I), ("type_ref", S), ("occupancy_type", S),
        ("arrival_ts", TS), ("departure_ts", TS), ("pax", I), ("rate", MONEY), ("floor", I),
    ),
    "reservations": _schema(
        ("reservation_id", L), ("name", S), ("source", S), ("agent", S), ("plan", S),
        ("market", S), ("email", S), ("remarks", S), ("country", S),
    ),
    "stays": _schema(
        ("stay_id", L), ("reservation_id", L), ("room_id", L), ("room_type", S),
        ("arrival_ts", TS), ("departure_ts", TS), ("pax", I), ("plan", S), ("rate", MONEY),
        ("status", S), ("checked_in", B),
    ),
    "guests": _schema(
        ("guest_id", L), ("room_no", S), ("name", S), ("first_name", S), ("last_name", S),
        ("nationality", S), ("country", S), ("arrival_ts", TS), ("departure_ts", TS),
        ("pax", I), ("passport_no", S), ("id_type", S), ("is_gone", B), ("balance", MONEY),
        ("remarks", S), ("reservation_id", L), ("master_bill_id", L),
    ),
    "night_audit": _schema(("audit_ts", TS), ("occupied", I), ("arrivals", I), ("pax", I)),
    "accounts": _schema(
        ("code", S), ("name", S), ("parent_code", S), ("type", S), ("level", I),
        ("opening_balance", MONEY), ("opening_side", S),
    ),
    "gl_lines": _schema(("voucher_no", S), ("account_code", S), ("side", S), ("amount", MONEY)),
    "store_transactions": _schema(
        ("voucher_no", S), ("txn_ts", TS), ("ref", S), ("amount", MONEY),
    ),
    "journal_vouchers": _schema(("voucher_no", S), ("entry_ts", TS)),
}

# Partition column of posting snapshots: the posting month as 'yyyy-MM'.
PARTITION_COLUMN = "posting_month"

# Posting tables and the timestamp their snapshots are partitioned by (month of posting).
POSTING_TIME_COLUMNS: dict[str, str] = {
    "bills": "bill_ts",
    "bill_nights": "bill_ts",
    "store_transactions": "txn_ts",
}


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is missing or has another type."""
    declared = TABLE_SCHEMAS[name]
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
