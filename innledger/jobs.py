"""Runnable jobs: each reads the hotel tables from a folder and runs one report with the site's
constants. They are the entry points a scheduler (or `spark-submit`) calls.

Every job takes `(spark, tables_dir)` and, where dates matter, the `window` to report on. It returns a
DataFrame; no report brings its data to the Spark driver (the snapshot loader only gathers one count
per table).
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow
from innledger.functions.calendar import latest_fiscal_start, stand_in_bs_months
from innledger.functions.expressions import day_of
from innledger.operators import (
    books, calendar_ops, dining, folio, forecast, frontdesk, guest_counts, ledger, occupancy, revenue, roomplan, search, search_index,
)
from innledger.plans import finance, reports
from innledger.session import work_dir
from innledger.functions.conform import clean_code, conform
from innledger.sources import links, snapshots
from innledger.sources.tables import HotelTables, file_version, read_raw, table_path
from innledger.streaming import charge_check, live, sittings

SITE = DEFAULT_SITE


def _tables(spark: SparkSession, tables_dir: str) -> HotelTables:
    return HotelTables(spark, tables_dir)


def _months(spark: SparkSession) -> DataFrame:
    """The BS month table used by the jobs: the whole synthetic stand-in, built by rule, since
    postings of any year may need a label."""
    return stand_in_bs_months(spark)


def _pnl_range(window: ReportWindow):
    """The profit-and-loss range: latest 17 July on or before the reporting day, to that day."""
    return latest_fiscal_start(window.as_of, SITE), window.as_of


# ---- revenue -------------------------------------------------------------------------------


def department_revenue_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.department_revenue(spark, _tables(spark, tables_dir).bills, window, SITE)


def revenue_statement_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.revenue_statement(spark, _tables(spark, tables_dir).bills, window, SITE)


def stats_revenue_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.stats_revenue(spark, _tables(spark, tables_dir).bills, window, SITE)


def revenue_overview_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.revenue_overview(_tables(spark, tables_dir).bills, window.date_from, window.date_to, SITE)


def room_revenue_detail_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.room_revenue_detail(_tables(spark, tables_dir).bills, window.date_from, window.date_to, SITE)


def spa_sales_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.spa_sales(_tables(spark, tables_dir).bills, window.date_from, window.date_to)


def restaurant_sales_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.restaurant_sales(_tables(spark, tables_dir).bills, window.date_from, window.date_to, "All")


def recent_bills_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.recent_bills(_tables(spark, tables_dir).bills, window.as_of, 90)


def revenue_by_code_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    lo, hi = _pnl_range(window)
    return revenue.revenue_by_code(_tables(spark, tables_dir).bills, lo, hi, SITE)


def revenue_by_department_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    lo, hi = _pnl_range(window)
    return revenue.revenue_by_department(revenue.revenue_by_code(_tables(spark, tables_dir).bills, lo, hi, SITE))


def cash_received_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return reports.cash_received(spark, _tables(spark, tables_dir).bills, _months(spark), window, SITE)


# ---- calendar ------------------------------------------------------------------------------


def _posting_days(bills: DataFrame) -> DataFrame:
    return bills.select(day_of("bill_ts").alias("day")).filter(F.col("day").isNotNull()).distinct()


def with_bs_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _posting_days(_tables(spark, tables_dir).bills)
    return calendar_ops.with_bs_date(days, "day", _months(spark)).orderBy("day")


def bs_to_ad_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Converts BS triples read from the night audit: year 2080 + occupied mod 3, month arrivals
    mod 14, day pax mod 34 (so some are invalid)."""
    audit = _tables(spark, tables_dir).night_audit
    triples = audit.select(
        "audit_ts",
        (F.lit(2080) + F.col("occupied") % 3).cast("int").alias("bs_year"),
        (F.col("arrivals") % 14).cast("int").alias("bs_month"),
        (F.col("pax") % 34).cast("int").alias("bs_day"),
    )
    return calendar_ops.bs_to_ad(triples, _months(spark), window.as_of)


def reporting_periods_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    days = _posting_days(_tables(spark, tables_dir).bills)
    return calendar_ops.reporting_periods(days, _months(spark), window.as_of).orderBy("day")


def with_fiscal_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    jv = _tables(spark, tables_dir).journal_vouchers
    days = jv.select(day_of("entry_ts").alias("day")).filter(F.col("day").isNotNull()).distinct()
    return calendar_ops.with_fiscal_start(days, "day", SITE).orderBy("day")


# ---- occupancy -----------------------------------------------------------------------------


def daily_occupancy_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return occupancy.daily_occupancy(spark, t.bills, t.rooms, window, SITE)


def daily_pax_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return occupancy.daily_pax(spark, _tables(spark, tables_dir).stays, window)


def daily_checkouts_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return occupancy.daily_checkouts(spark, _tables(spark, tables_dir).stays, window)


def occupancy_to_date_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return occupancy.occupancy_to_date(spark, _tables(spark, tables_dir).bills, _months(spark), window, SITE)


def range_occupancy_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    periods = occupancy.rolling_periods(spark, window)
    return occupancy.range_occupancy(spark, t.bills, t.rooms, periods, SITE).orderBy("day", "period")


def live_occupancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy.live_occupancy(_tables(spark, tables_dir).rooms, SITE)


def audit_snapshot_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return occupancy.audit_snapshot(spark, _tables(spark, tables_dir).night_audit, window)




# ---- ledger --------------------------------------------------------------------------------


def _gl_activity(t: HotelTables, window: ReportWindow) -> DataFrame:
    lo, hi = _pnl_range(window)
    return ledger.gl_activity(t.gl_lines, t.accounts, t.store_transactions, t.journal_vouchers, lo, hi)


def gl_activity_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return _gl_activity(_tables(spark, tables_dir), window)


def expense_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.expense_tree(_tables(spark, tables_dir).accounts)


def classify_expenses_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ledger.classify_expenses(_gl_activity(t, window), ledger.expense_categories(t.accounts, SITE)).orderBy("code")


def income_split_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ledger.income_split(_gl_activity(_tables(spark, tables_dir), window), SITE).orderBy("code")


def profit_and_loss_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return finance.profit_and_loss(spark, _tables(spark, tables_dir), window.as_of, site=SITE)


def fiscal_year_profit_and_loss_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return finance.fiscal_year_profit_and_loss(spark, _tables(spark, tables_dir), window.date_from, window.date_to, SITE)


def account_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ledger.account_balance(t.gl_lines, t.accounts)


def _cash_balances(t: HotelTables, window: ReportWindow) -> DataFrame:
    lo, hi = _pnl_range(window)
    return ledger.cash_account_balances(t.gl_lines, t.accounts, t.store_transactions, t.journal_vouchers, lo, hi)


def cash_account_balances_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return _cash_balances(_tables(spark, tables_dir), window)


def sub_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.sub_accounts(_tables(spark, tables_dir).accounts, SITE.main_cash_account)


def cash_parent_totals_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return ledger.cash_parent_totals(spark, _cash_balances(_tables(spark, tables_dir), window), SITE.expected_cash)


def cash_account_report_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return finance.cash_account_report(spark, _tables(spark, tables_dir), window.as_of, SITE)


def transactions_by_ref_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    lo, hi = _pnl_range(window)
    return ledger.transactions_by_ref(_tables(spark, tables_dir).store_transactions, lo, hi)


def gl_by_account_type_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    lo, hi = _pnl_range(window)
    return ledger.gl_by_account_type(t.gl_lines, t.accounts, t.store_transactions, lo, hi)


def voucher_prefixes_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    lo, hi = _pnl_range(window)
    return ledger.voucher_prefixes(t.gl_lines, t.store_transactions, lo, hi)


def voucher_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.voucher_sample(_tables(spark, tables_dir).raw("gl_lines"), "Iss", 5)


def ledger_diagnostics_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    lo, hi = _pnl_range(window)
    return finance.ledger_diagnostics(_tables(spark, tables_dir), lo, hi)


# ---- front desk ----------------------------------------------------------------------------

SEARCH_TEXT = "ka"
SEARCH_K = 6


def rack_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frontdesk.rack_counts(_tables(spark, tables_dir).rooms)


def room_grid_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.room_grid(t.rooms, t.guests, window.as_of)


def room_grid_summary_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.room_grid_summary(frontdesk.room_grid(t.rooms, t.guests, window.as_of))


def room_rack_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.room_rack(t.rooms, t.guests, t.stays, t.reservations, t.bills, window.as_of)


def inhouse_guests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.inhouse_guests(t.guests, t.rooms, t.reservations)


def reservation_list_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.reservation_list(t.stays, t.reservations, t.rooms, "upcoming", window.as_of, 30)


def open_movements_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.open_movements(spark, t.stays, t.reservations, window)


def expected_movements_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return frontdesk.expected_movements(spark, _tables(spark, tables_dir).stays, window)


def search_guests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_guests(_tables(spark, tables_dir).guests, SEARCH_TEXT, SEARCH_K)


def search_bills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_bills(_tables(spark, tables_dir).bills, SEARCH_TEXT, SEARCH_K)


def search_room_nights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return search.search_room_nights(t.bill_nights, t.guests, t.reservations, SEARCH_TEXT, SEARCH_K)


def global_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return search.global_search(t.guests, t.bills, t.bill_nights, t.reservations, SEARCH_TEXT, SEARCH_K)


def master_folio_job(spark: SparkSession, tables_dir: str, mb_ids: list[int] | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return folio.master_folio(t.master_bills, t.bills, t.bill_nights, mb_ids)


def report_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folio documents, also written as JSON-lines files under the shared work folder."""
    t = _tables(spark, tables_dir)
    docs = folio.folio_documents(folio.master_folio(t.master_bills, t.bills, t.bill_nights))
    path = work_dir(spark, "folio_documents")
    folio.write_json_lines(docs, path)
    return folio.read_json_lines(spark, path)


# ---- composite daily reports ---------------------------------------------------------------


def daily_dashboard_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return reports.daily_dashboard(spark, _tables(spark, tables_dir), _months(spark), window, SITE)


def occupancy_report_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return reports.occupancy_report(spark, _tables(spark, tables_dir), _months(spark), window, SITE)


def daily_stats_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return reports.daily_stats(spark, _tables(spark, tables_dir), window, SITE)


def daily_digest_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return reports.daily_digest(spark, _tables(spark, tables_dir), _months(spark), "Daily Report", window, SITE)


def bs_month_summary_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return reports.bs_month_summary(spark, _tables(spark, tables_dir).bills, _months(spark), window, SITE)


# ---- sources and streams -------------------------------------------------------------------


def _run_id(tables_dir: str, definition: str = "") -> str:
    """A stable folder name per input (and per stream definition), so a rerun on the same input
    resumes from its saved progress rather than starting over, while a changed definition starts
    a fresh checkpoint instead of meeting an incompatible saved state."""
    return hashlib.sha1(f"{tables_dir}|{definition}".encode()).hexdigest()[:16]


def conform_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.conform_table(spark, tables_dir, "bills")


def load_hotel_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.load_hotel_tables(spark, tables_dir, work_dir(spark, "snapshots"))


def table_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = read_raw(spark, tables_dir, "bills").select("bill_no", "bill_ts", "code", "room_no", "total")
    return snapshots.table_sample(
        bills, 5, clean_code("code") == "RC", [F.col("bill_ts").desc(), F.col("bill_no").desc()]
    )


def live_daily_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "live_daily_kpis", _run_id(tables_dir, live.KPI_DEFINITION + "|versions" + file_version(spark, tables_dir, "bills")))
    stream = live.stream_table(spark, tables_dir, "bills")
    live.run_live_daily_kpis(spark, stream, f"{base}/daily", f"{base}/checkpoint", SITE)
    return live.read_daily_kpis(spark, f"{base}/daily")


def live_room_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "live_room_status", _run_id(tables_dir, live.ROOM_STATUS_DEFINITION + "|versions" + file_version(spark, tables_dir, "rooms")))
    stream = live.stream_table(spark, tables_dir, "rooms")
    live.run_live_room_status(spark, stream, f"{base}/counts", f"{base}/checkpoint")
    return live.read_rack_counts(spark, f"{base}/counts")


def live_sittings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings of orders charged to guest rooms, from the stream of postings."""
    base = work_dir(spark, "live_sittings", _run_id(tables_dir, sittings.DEFINITION + file_version(spark, tables_dir, "bills")))
    sittings.run_live_sittings(spark, live.stream_table(spark, tables_dir, "bills"), f"{base}/batches", f"{base}/checkpoint")
    return sittings.read_sittings(spark, f"{base}/batches")


def live_charge_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights charged by room postings or on master bills only, from the streams of both."""
    version = "".join(file_version(spark, tables_dir, name) for name in ("bills", "bill_nights"))
    base = work_dir(spark, "live_charge_check", _run_id(tables_dir, charge_check.DEFINITION + version))
    charges = charge_check.night_charges(*(live.stream_table(spark, tables_dir, name) for name in ("bills", "bill_nights")))
    charge_check.run_live_charge_check(spark, charges, f"{base}/batches", f"{base}/checkpoint")
    return charge_check.read_one_sided_nights(spark, f"{base}/batches")


# ---- further reports -----------------------------------------------------------------------


def room_kpis_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.room_kpis(spark, _tables(spark, tables_dir).bills, _tables(spark, tables_dir).rooms, window, SITE)


def room_type_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frontdesk.room_type_rates(conform(spark.read.parquet(table_path(spark, tables_dir, "room_types"))))


def void_audit_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return revenue.void_audit(_tables(spark, tables_dir).bills, window.date_from, window.date_to)


def source_of_business_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frontdesk.source_of_business(t.stays, t.reservations, window)


def folio_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return folio.folio_balances(folio.master_folio(t.master_bills, t.bills, t.bill_nights), SITE.non_revenue_codes)


def guest_nationality_mix_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return frontdesk.guest_nationality_mix(_tables(spark, tables_dir).guests, window)


# ---- room planning, dishes and the month's close -------------------------------------------


def double_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return roomplan.double_bookings(t.stays, t.rooms)


def missing_room_charges_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return roomplan.missing_room_charges(t.stays, t.rooms, t.bills, t.bill_nights, window)


def room_availability_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return roomplan.room_availability(t.stays, t.rooms, t.optional("room_types"), window.as_of)


def assign_rooms_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    return roomplan.assign_rooms(spark, t.stays, t.rooms, t.optional("room_types"), window.as_of)


def balance_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return books.balance_sheet(spark, t.gl_lines, t.accounts)


def ledger_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    out = work_dir(spark, "ledger_close")
    return books.ledger_close(spark, t.gl_lines, t.accounts, t.store_transactions, t.journal_vouchers, out)


def clean_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books.clean_postings(spark, _tables(spark, tables_dir).bills, work_dir(spark, "clean_postings"), SITE)


def dish_report_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    t = _tables(spark, tables_dir)
    tables = (t.optional(name) for name in ("bill_items", "menu", "covers"))
    return revenue.dish_report(*tables, window.date_from, window.date_to, "All")


def dish_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return dining.dish_pairs(spark, t.optional("bill_items"), t.optional("menu"))


# ---- forecast, search index, exchange rates and actual stays -------------------------------

INDEXED_SEARCHES = ("KA", "ra_so", "lu%ta", "101", "मे")


def room_forecast_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return forecast.room_forecast(spark, _tables(spark, tables_dir).bills, window.as_of, site=SITE)


def search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    index = work_dir(spark, "search_index")
    search_index.build_search_index(search_index.searchable_rows(t.guests, t.bills, t.bill_nights, t.reservations), index)
    return search_index.search_all(spark, index, INDEXED_SEARCHES)


def fill_exchange_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books.fill_exchange_rates(spark, _tables(spark, tables_dir).bills, work_dir(spark, "rated_postings"), SITE)


def actual_stays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy.actual_stays(_tables(spark, tables_dir).bills)


def revenue_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_cube(_tables(spark, tables_dir).bills, SITE)


def distinct_guests_job(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Counts for the week, month and year that end on each day."""
    summaries = work_dir(spark, "guests_by_day")
    guest_counts.summarise_guests(_tables(spark, tables_dir).guests, summaries, window.date_from - timedelta(days=364), window.date_to)
    return guest_counts.distinct_guests(spark, summaries, window.date_from, window.date_to)


def check_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    names = {column.split(".")[0] for link in links.LINKS.items() for column in link}
    return links.check_links(spark, {name: t.optional(name) for name in names}, work_dir(spark, "broken_links"))
