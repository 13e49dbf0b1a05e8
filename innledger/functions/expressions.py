"""Column expressions shared by the reports: liveness, currency, money, rounding and labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innledger.config import DEFAULT_SITE

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(10, 4)
SUM_MONEY = T.DecimalType(38, 2)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def one_rate() -> Column:
    return F.lit(1).cast(RATE)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(is_void: Column | str = "is_void") -> Column:
    """A posting is live when its void flag is NULL or false."""
    return ~F.coalesce(col(is_void), F.lit(False))


def is_foreign(currency: Column | str = "currency", home: str = DEFAULT_SITE.home_currency) -> Column:
    """Foreign means a currency that is neither the home currency nor NULL."""
    c = col(currency)
    return c.isNotNull() & (c != F.lit(home))


def amt(c: Column | str) -> Column:
    """A money column with NULL read as 0."""
    return F.coalesce(col(c), zero_money())


def rate_or_one(c: Column | str = "fx_rate") -> Column:
    """An FX rate with NULL read as 1 (0 stays 0)."""
    return F.coalesce(col(c), one_rate())


def shown_rate(c: Column | str = "fx_rate") -> Column:
    """An FX rate as shown on screen: NULL or 0 shows 1."""
    r = col(c)
    return F.when(r.isNull() | (r == 0), one_rate()).otherwise(r).cast(RATE)


def money2(x: Column) -> Column:
    """Round half-even to 2 decimals, typed decimal(38,2)."""
    return F.bround(x, 2).cast(SUM_MONEY)


def whole(x: Column) -> Column:
    """Round half-even to a whole unit, typed bigint."""
    return F.bround(x, 0).cast(T.LongType())


def pct_half_even(num: Column, den: Column, digits: int = 1) -> Column:
    """num / den * 100 rounded half-even to `digits` decimals, exactly, as double; 0 when den is 0.

    Uses integer arithmetic on counts so that ties are decided exactly, whatever the divisor.
    """
    scale = 10 ** (digits + 2)
    n = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    q = F.floor(n / d).cast("long")
    r = n - q * d
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (q % 2 != 0))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when((d.isNull()) | (d == 0), F.lit(0.0)).otherwise(
        (rounded.cast(T.DecimalType(38, 0)) / F.lit(10 ** digits)).cast("double")
    )


def day_of(ts: Column | str) -> Column:
    """Calendar date of a local timestamp, with no time-zone shift."""
    return F.to_date(col(ts))


def night_of(ts: Column | str) -> Column:
    """The night that a room charge stands for: its posting day, or the day before at exactly midnight."""
    return F.to_date(col(ts) - F.lit(timedelta(microseconds=1)))


def blank_to_empty(c: Column | str) -> Column:
    """Text with NULL shown as ''."""
    return F.coalesce(col(c), F.lit(""))


def nonblank(c: Column | str) -> Column:
    """NULL when the text is NULL or blank, else the text."""
    x = col(c)
    return F.when(x.isNotNull() & (x != ""), x)


def label_map(key: Column, mapping: dict, default: Column | str | None) -> Column:
    """Look a key up in a literal map, falling back to a default."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    found = F.try_element_at(F.create_map(*pairs), key)
    if default is None:
        return found
    dflt = F.lit(default) if isinstance(default, str) else default
    return F.coalesce(found, dflt)


# Room status codes: (label, group).
ROOM_STATUS = {
    0: ("Occupied", "occupied"),
    1: ("Vacant", "vacant"),
    2: ("Dirty", "dirty"),
    3: ("Out of Order", "ooo"),
    4: ("Inspect", "inspect"),
    5: ("Departure", "departure"),
    6: ("Out of Service", "ooo"),
    7: ("House Use", "houseuse"),
}

# Rack-count columns and the status codes each counts.
RACK_COLUMNS = {
    "occupied": (0,),
    "vacant": (1,),
    "dirty": (2,),
    "ooo": (3, 6),
    "inspect": (4,),
    "departure": (5,),
    "houseuse": (7,),
}

# Display order of the room-grid legend.
GRID_GROUP_ORDER = ("occupied", "departure", "dirty", "inspect", "vacant", "ooo", "houseuse")


def status_label(status: Column, unknown: str = "Unknown") -> Column:
    return label_map(status, {k: v[0] for k, v in ROOM_STATUS.items()}, unknown)


def status_group(status: Column) -> Column:
    return label_map(status, {k: v[1] for k, v in ROOM_STATUS.items()}, "vacant")


def sales_pay_label(pay_mode: Column | str = "pay_mode") -> Column:
    """Pay label of the outlet sales lists: 0 or NULL Room/Charge, 1 and 2 Cash, 3 Complimentary,
    any other n 'Mode<n>'."""
    p = col(pay_mode)
    return (
        F.when(p.isNull() | (p == 0), F.lit("Room/Charge"))
        .when(p.isin(1, 2), F.lit("Cash"))
        .when(p == 3, F.lit("Complimentary"))
        .otherwise(F.concat(F.lit("Mode"), p.cast("string")))
    )


def search_pay_label(pay_mode: Column | str = "pay_mode") -> Column:
    """Pay label of search results: 0 Room/Charge, 1 Cash, 3 Complimentary, else Other."""
    p = col(pay_mode)
    return (
        F.when(p == 0, F.lit("Room/Charge"))
        .when(p == 1, F.lit("Cash"))
        .when(p == 3, F.lit("Complimentary"))
        .otherwise(F.lit("Other"))
    )


def midnight(day: date) -> Column:
    """The start of a day as a local timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def posted_between(df, ts: str, lo: date, hi: date | None = None):
    """Rows whose timestamp falls on a day in [lo, hi] (hi None: no upper bound).

    The bounds are timestamp literals, so Parquet row groups are skipped by their min/max; on a
    month-partitioned snapshot the matching posting_month partitions are pruned as well.
    """
    cond = F.col(ts) >= midnight(lo)
    if hi is not None:
        cond = cond & (F.col(ts) < midnight(hi + timedelta(days=1)))
    if "posting_month" in df.columns:
        cond = cond & (F.col("posting_month") >= F.lit(lo.strftime("%Y-%m")))
        if hi is not None:
            cond = cond & (F.col("posting_month") <= F.lit(hi.strftime("%Y-%m")))
    return df.filter(cond)
