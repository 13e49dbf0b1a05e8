"""Revenue, cash and posting lists.

The property counts revenue under several policies that give different totals for the same day, so
each is named and kept apart:

* dashboard: room charge and meal plan converted by rate when foreign; other codes never converted.
* overview: room (charge + plan) converted when foreign; spa and restaurant always converted.
* statistics: room charge and plan always converted; other codes never.
* profit and loss: like dashboard, over every code but the non-revenue ones.
* line: each posting's total times its rate.

Daily reports come from one fused aggregate of `bills` (see `daily`); lists are filters and
projections that keep whole-stage codegen end to end.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow, Site
from innledger.functions.expressions import (
    SUM_MONEY,
    amt,
    blank_to_empty,
    day_of,
    is_foreign,
    is_live,
    money2,
    nonblank,
    posted_between,
    rate_or_one,
    sales_pay_label,
    shown_rate,
    whole,
)
from innledger.operators.occupancy import room_capacity, with_one_row
from innledger.operators.daily import bill_measure_columns, live_bills_between, measures_from, with_previous

DEPARTMENTS = ["room", "meal_plan", "food", "beverage", "spa", "laundry", "misc"]


def department_revenue_exact(
    spark: SparkSession, bills: DataFrame, lo: date, hi: date, site: Site = DEFAULT_SITE,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Exact (unrounded) dashboard-policy department measures for every day in [lo, hi]."""
    return measures_from(spark, daily, bills, lo, hi, DEPARTMENTS, site)


def department_revenue(
    spark: SparkSession, bills: DataFrame, window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Seven daily department measures under the dashboard policy, rounded to 2 decimals."""
    exact = department_revenue_exact(spark, bills, window.date_from, window.date_to, site)
    return exact.select("day", *[money2(F.col(c)).alias(c) for c in DEPARTMENTS]).orderBy("day")


# The ten lines of the daily revenue statement: (line_no, label, source, is_subtotal).
STATEMENT_LINES = [
    (1, "Room Sales", "room", False),
    (2, "Meal Plan", "meal_plan", False),
    (3, "Room Revenue", "room+meal_plan", True),
    (4, "Food", "food", False),
    (5, "Beverage", "beverage", False),
    (6, "Restaurant Sales", "food+beverage", True),
    (7, "SPA / Transport", "spa", False),
    (8, "Laundry", "laundry", False),
    (9, "Miscellaneous", "misc", False),
    (10, "Total", "total", False),
]


def revenue_statement(
    spark: SparkSession, bills: DataFrame, window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Ten statement lines per day with today, yesterday, change and a subtotal flag.

    Subtotals add the exact lines; Total adds the seven rounded non-subtotal lines.
    """
    lo = window.date_from - timedelta(days=1)
    exact = department_revenue_exact(spark, bills, lo, window.date_to, site, daily)
    both = with_previous(exact, DEPARTMENTS, "y_").filter(F.col("day") >= F.lit(window.date_from))

    def value(src: str, prefix: str):
        parts = src.split("+")
        expr = F.col(prefix + parts[0])
        for p in parts[1:]:
            expr = expr + F.col(prefix + p)
        return expr

    entries = []
    for line_no, label, src, sub in STATEMENT_LINES:
        if src == "total":
            today = sum((money2(F.col(c)) for c in DEPARTMENTS[1:]), money2(F.col(DEPARTMENTS[0])))
            yest = sum((money2(F.col("y_" + c)) for c in DEPARTMENTS[1:]), money2(F.col("y_" + DEPARTMENTS[0])))
            change = today - yest
        else:
            today = money2(value(src, ""))
            yest = money2(value(src, "y_"))
            change = money2(value(src, "") - value(src, "y_"))
        entries.append(
            F.struct(
                F.lit(line_no).alias("line_no"),
                F.lit(label).alias("label"),
                today.cast(SUM_MONEY).alias("today"),
                yest.cast(SUM_MONEY).alias("yesterday"),
                change.cast(SUM_MONEY).alias("change"),
                F.lit(sub).alias("is_subtotal"),
            )
        )
    return (
        both.select("day", F.inline(F.array(*entries)))
        .select("day", "line_no", "label", "today", "yesterday", "change", "is_subtotal")
        .orderBy("day", "line_no")
    )


def stats_revenue(
    spark: SparkSession, bills: DataFrame, window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Daily revenue of the statistics page in whole units; room figures always converted."""
    names = ["stats_room", "stats_plan", "food", "beverage", "spa", "laundry", "minibar", "cash"]
    daily = measures_from(spark, daily, bills, window.date_from, window.date_to, names, site)
    total = sum(
        (F.col(c) for c in ["stats_plan", "food", "beverage", "spa", "laundry", "minibar"]),
        F.col("stats_room"),
    )
    return daily.select(
        "day",
        whole(F.col("stats_room")).alias("room"),
        whole(F.col("stats_plan")).alias("plan"),
        whole(F.col("food")).alias("food"),
        whole(F.col("beverage")).alias("beverage"),
        whole(F.col("spa")).alias("spa"),
        whole(F.col("laundry")).alias("laundry"),
        whole(F.col("minibar")).alias("minibar"),
        whole(total).alias("total"),
        whole(F.col("cash")).alias("cash"),
    ).orderBy("day")


def revenue_overview(
    bills: DataFrame, date_from: date, date_to: date, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Room, spa and restaurant revenue with posting counts over a range (overview policy)."""
    names = ["ov_room", "ov_spa", "ov_restaurant", "ov_room_count", "ov_spa_count", "ov_restaurant_count"]
    cols = bill_measure_columns(site)
    agg = live_bills_between(bills, date_from, date_to).agg(*[cols[n].alias(n) for n in names])
    room = money2(F.coalesce(F.col("ov_room"), F.lit(0)))
    spa = money2(F.coalesce(F.col("ov_spa"), F.lit(0)))
    rest = money2(F.coalesce(F.col("ov_restaurant"), F.lit(0)))
    return agg.select(
        room.alias("room"),
        spa.alias("spa"),
        rest.alias("restaurant"),
        (room + spa + rest).cast(SUM_MONEY).alias("total"),
        F.col("ov_room_count").alias("room_count"),
        F.col("ov_spa_count").alias("spa_count"),
        F.col("ov_restaurant_count").alias("restaurant_count"),
    )


def _posting_range(bills: DataFrame, date_from: date, date_to: date) -> DataFrame:
    return live_bills_between(bills, date_from, date_to)


def room_revenue_detail(
    bills: DataFrame, date_from: date, date_to: date, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Every live room-charge posting in a range with charge, plan, taxes and home-currency total."""
    rows = _posting_range(bills, date_from, date_to).filter(F.col("code") == "RC")
    base = amt("room_charge") + amt("plan_amount")
    total_home = F.when(is_foreign("currency", site.home_currency), base * rate_or_one()).otherwise(base)
    return rows.select(
        "bill_ts",
        "bill_no",
        "room_no",
        F.coalesce(nonblank("guest_name"), F.col("room_no")).alias("guest"),
        F.coalesce(F.col("currency"), F.lit(site.home_currency)).alias("currency"),
        amt("room_charge").alias("room_charge"),
        amt("plan_amount").alias("plan_amount"),
        amt("vat").alias("vat"),
        amt("tax").alias("tax"),
        shown_rate("fx_rate").alias("fx_rate"),
        money2(total_home).alias("total_home"),
        F.coalesce(F.col("pay_mode") == 3, F.lit(False)).alias("is_comp"),
    )


def _sales_columns() -> list:
    return [
        "bill_ts",
        nonblank("bill_no").alias("bill_no"),
        "room_no",
        F.coalesce(nonblank("customer_name"), nonblank("guest_name"), F.lit("")).alias("name"),
        money2(amt("total") * rate_or_one()).alias("amount"),
        amt("vat").alias("vat"),
        amt("discount").alias("discount"),
        amt("comp_amount").alias("comp_amount"),
        amt("cash_amount").alias("cash_amount"),
        amt("credit_amount").alias("credit_amount"),
    ]


def spa_sales(bills: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Live spa or transport postings in a range with amounts, taxes, payment split and pay label."""
    rows = _posting_range(bills, date_from, date_to).filter(F.col("code") == "SPA")
    return rows.select(
        *_sales_columns(), "receipt_no", "pay_mode", sales_pay_label().alias("pay_label")
    )


# Outlet names and the bill codes they select.
OUTLETS = {"Restaurant": "RES", "Bar": "BAR"}


def restaurant_sales(bills: DataFrame, date_from: date, date_to: date, outlet: str = "All") -> DataFrame:
    """Live restaurant and bar postings with amounts, taxes, payment split and food/beverage split.

    outlet 'Restaurant' selects RES, 'Bar' selects BAR and any other value both.
    """
    codes = [OUTLETS[outlet]] if outlet in OUTLETS else list(OUTLETS.values())
    rows = _posting_range(bills, date_from, date_to).filter(F.col("code").isin(*codes))
    outlet_name = F.when(F.col("code") == "RES", "Restaurant").when(F.col("code") == "BAR", "Bar")
    cols = _sales_columns()
    return rows.select(
        cols[0],
        cols[1],
        outlet_name.alias("outlet"),
        *cols[2:],
        amt("food_amount").alias("food_amount"),
        amt("beverage_amount").alias("beverage_amount"),
        sales_pay_label().alias("pay_label"),
    )


def recent_bills(
    bills: DataFrame, as_of: date, days: int = 90, room: str | None = None,
    descriptions: DataFrame | None = None,
) -> DataFrame:
    """Live postings on or after as_of - days, newest first.

    descriptions (code, description) names the codes when supplied; otherwise the code is shown.
    """
    since = as_of - timedelta(days=days)
    rows = posted_between(bills, "bill_ts", since).filter(is_live("is_void"))
    if room is not None:
        rows = rows.filter(F.col("room_no") == F.upper(F.trim(F.lit(room))))
    if descriptions is not None:
        rows = rows.join(descriptions.select("code", F.col("description").alias("_desc")), "code", "left")
        desc = F.coalesce(nonblank("_desc"), blank_to_empty("code"))
    else:
        desc = blank_to_empty("code")
    shown = shown_rate("fx_rate")
    return rows.select(
        "bill_no",
        "bill_ts",
        "code",
        desc.alias("description"),
        "room_no",
        "currency",
        amt("total").alias("amount"),
        shown.alias("fx_rate"),
        money2(amt("total") * shown).alias("amount_home"),
        amt("vat").alias("vat"),
        amt("tax").alias("tax"),
        amt("discount").alias("discount"),
        "pay_mode",
        "receipt_no",
        day_of("arrival_ts").alias("arrival_date"),
        day_of("departure_ts").alias("departure_date"),
    ).orderBy(F.col("bill_ts").desc(), F.col("bill_no").desc())


def revenue_by_code_periods(
    bills: DataFrame, date_from: date, date_to: date, period: Callable[[Column], Column] | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Revenue total, tariff and plan per (period, bill code), without the non-revenue codes.

    `period(day)` names the period of a posting day (by default one period, date_from). A NULL or
    blank code is renamed MIS before grouping, so it adds to the real MIS group.
    """
    rows = _posting_range(bills, date_from, date_to).withColumn(
        "code", F.coalesce(nonblank("code"), F.lit("MIS"))
    ).filter(~F.col("code").isin(*site.non_revenue_codes))
    p = period(F.col("day")) if period else F.lit(date_from)
    rc = F.col("code") == "RC"
    factor = F.when(is_foreign("currency", site.home_currency), rate_or_one()).otherwise(F.lit(1))
    agg = rows.groupBy(p.alias("period"), "code").agg(
        F.sum(F.when(rc, (amt("room_charge") * factor).cast("decimal(29,6)"))).alias("_tariff"),
        F.sum(F.when(rc, (amt("plan_amount") * factor).cast("decimal(29,6)"))).alias("_plan"),
        F.sum(F.when(~rc, amt("total"))).alias("_total"),
    )
    tariff = F.coalesce(F.col("_tariff"), F.lit(0))
    plan = F.coalesce(F.col("_plan"), F.lit(0))
    total = F.when(F.col("code") == "RC", tariff + plan).otherwise(F.coalesce(F.col("_total"), F.lit(0)))
    return agg.select(
        "period", "code", money2(total).alias("total"), money2(tariff).alias("tariff"), money2(plan).alias("plan")
    )


def revenue_by_code(
    bills: DataFrame, date_from: date, date_to: date, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Revenue total, tariff and plan per bill code over [date_from, date_to] for profit and loss."""
    return revenue_by_code_periods(bills, date_from, date_to, None, site).drop("period").orderBy("code")


# Department of each revenue code in the profit-and-loss fold; any other code is 'other'.
DEPARTMENT_OF_CODE = {
    "RES": "food",
    "BAR": "beverage",
    "MBAR": "beverage",
    "SPA": "spa",
    "FLT": "spa",
    "LAU": "laundry",
    "BAK": "bakery",
    "COF": "coffee",
}

PNL_DEPARTMENTS = ["food", "beverage", "spa", "laundry", "bakery", "coffee", "other"]


def revenue_by_department(by_code: DataFrame) -> DataFrame:
    """Fold per-code rounded revenue into the profit-and-loss departments, one row."""
    pairs = []
    for k, v in DEPARTMENT_OF_CODE.items():
        pairs.extend([F.lit(k), F.lit(v)])
    dept = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("code")), F.lit("other"))
    rc = F.col("code") == "RC"

    def s(cond, c="total"):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(SUM_MONEY)

    keys = [c for c in ("period",) if c in by_code.columns]
    agg = by_code.groupBy(*keys).agg(
        s(rc, "tariff").alias("room_tariff"),
        s(rc, "plan").alias("room_plan"),
        s(rc).alias("room"),
        *[s(~rc & (dept == d)).alias(d) for d in PNL_DEPARTMENTS],
    )
    total = sum((F.col(d) for d in PNL_DEPARTMENTS), F.col("room"))
    return agg.select(
        *keys, "room_tariff", "room_plan", "room", *PNL_DEPARTMENTS, total.cast(SUM_MONEY).alias("total")
    )


def dish_report(
    items: DataFrame, menu: DataFrame, covers: DataFrame, date_from: date, date_to: date, outlet: str = "All"
) -> DataFrame:
    """Quantity, average price and amount per dish name and outlet, dated by the cover.

    items (cover_id, menu_id, outlet, quantity, price, amount), menu (menu_id, name) and covers
    (cover_id, cover_ts). Dishes are grouped by name, not id; the average price is unweighted with
    NULL as 0; there is no void filter or currency conversion. outlet 'Restaurant' or 'Bar' keeps
    that outlet's code, any other value all outlets. Largest amount first.
    """
    c = posted_between(covers, "cover_ts", date_from, date_to).select("cover_id")
    it = items if outlet not in OUTLETS else items.filter(F.col("outlet") == OUTLETS[outlet])
    j = it.join(c, "cover_id").join(menu.select("menu_id", F.col("name").alias("dish")), "menu_id")
    return j.groupBy("dish", "outlet").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("quantity"),
        money2(F.avg(amt("price"))).alias("avg_price"),
        F.sum(amt("amount")).cast(SUM_MONEY).alias("amount"),
    ).orderBy(F.col("amount").desc(), "dish", "outlet")


def room_kpis(
    spark: SparkSession, bills: DataFrame, rooms: DataFrame, window: ReportWindow = DEFAULT_WINDOW, site: Site = DEFAULT_SITE,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Daily average daily rate (room sales per room night) and revenue per available room.

    Room sales follow the dashboard policy (room charge, converted when foreign); room nights are
    the same live room-charge rows; available rooms are those of the room table. Both rates
    are rounded half-even to 2 decimals; ADR is 0 on a day without room nights.
    """
    d = measures_from(spark, daily, bills, window.date_from, window.date_to, ["room", "rc_rows"], site)
    # The quotient keeps 14 places, so rounding it half-even to 2 places is exact for any divisor
    # below 2e8 (a six-place amount over n is never within 1e-14 of a tie unless it is one).
    room = F.col("room").cast("decimal(30,6)")
    adr = F.when(F.col("rc_rows") == 0, F.lit(0)).otherwise(room / F.col("rc_rows").cast("decimal(10,0)"))
    return with_one_row(d, room_capacity(rooms, site)).select(
        "day",
        F.col("rc_rows").alias("room_nights"),
        money2(F.col("room")).alias("room_sales"),
        money2(adr).alias("adr"),
        money2(room / F.col("capacity").cast("decimal(10,0)")).alias("revpar"),
    ).orderBy("day")


def void_audit(bills: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Voided postings per posting day and code: how many and their total (NULL total counts 0)."""
    voided = posted_between(bills, "bill_ts", date_from, date_to).filter(F.coalesce(F.col("is_void"), F.lit(False)))
    return voided.groupBy(day_of("bill_ts").alias("day"), blank_to_empty("code").alias("code")).agg(
        F.count(F.lit(1)).alias("voids"), F.sum(amt("total")).cast(SUM_MONEY).alias("amount")
    ).orderBy("day", "code")


def revenue_cube(bills: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Revenue by month, code, currency and pay mode, with the subtotals of every choice of these.

    Codes and amounts are those of the profit-and-loss policy, unrounded. A column that a subtotal leaves
    out is NULL and its `all_` flag true; NULL with a false flag is a group of rows without a value.
    Postings are summed to the finest groups first, so only those are multiplied into subtotals.
    """
    code = F.coalesce(nonblank("code"), F.lit("MIS"))
    rate = F.when(is_foreign("currency", site.home_currency), rate_or_one()).otherwise(F.lit(1).cast("decimal(10,4)"))
    rows = bills.filter(is_live()).select(
        F.trunc("bill_ts", "month").alias("month"), code.alias("code"), "currency", "pay_mode",
        F.when(code == "RC", (amt("room_charge") + amt("plan_amount")) * rate).otherwise(amt("total")).alias("amount"),
    ).filter(~F.col("code").isin(*site.non_revenue_codes))
    by = {"month": "all_months", "code": "all_codes", "currency": "all_currencies", "pay_mode": "all_modes"}
    finest = rows.groupBy(*by).agg(F.count("*").alias("rows"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
    sums = finest.cube(*by).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in by.items()), F.sum("rows").alias("rows"), F.sum("amount").cast("decimal(38,6)").alias("amount")
    )
    return sums.select(*by, *by.values(), "rows", "amount")
