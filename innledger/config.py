"""Site constants and report windows.

The property's fixed figures live here so that every report reads them from one place and a second
property can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Site:
    """Configuration of one property and its books."""

    # Rooms the property sells; used as capacity where a report does not count the room table.
    capacity: int = 27
    # Home currency; a posting in any other (non-NULL) currency is foreign.
    home_currency: str = "NRS"
    # Ledger fiscal year start (17 July).
    fiscal_month: int = 7
    fiscal_day: int = 17
    # Expense roots: children of the first are indirect, of the second direct.
    indirect_root: str = "300015"
    direct_root: str = "300016"
    # Income accounts reported below the operating line.
    below_line: tuple[str, ...] = ("400016",)
    # The main cash account whose children the cash page lists.
    main_cash_account: str = "100084"
    # Most parent steps taken when classifying an expense account.
    max_tree_depth: int = 10
    # Bill codes that are payments, advances or transfers rather than revenue.
    non_revenue_codes: tuple[str, ...] = ("ACR", "PMT", "RCT", "MB", "CR", "ADV", "CADV")
    # Expected cash figures per parent account, for reconciliation (none by default).
    expected_cash: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ReportWindow:
    """The days a report covers and the reporting day that stands in for the wall clock."""

    date_from: date = date(2023, 7, 1)
    date_to: date = date(2025, 6, 30)
    as_of: date = date(2025, 6, 30)


DEFAULT_SITE = Site()
DEFAULT_WINDOW = ReportWindow()
