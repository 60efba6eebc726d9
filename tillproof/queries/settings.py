"""Dates and merchant lists for the June 2025 audit cycle."""

from datetime import date
from pathlib import Path

from tillproof.plans import cost_feeds

START_DATE = cost_feeds.START_DATE

# Settings file that overrides the default thresholds, issuers, tax, sources and periods.
REVISED_TERMS = Path(__file__).with_name("revised_terms.json")

FEE_RUN_DATE = date(2025, 6, 24)
CHECK_RUN_DATE = date(2025, 6, 20)
CLOSED_MONTH = date(2025, 5, 1)
RUNNING_MONTH = date(2025, 6, 1)

# The ISO week for which the weekly reports were exported.
REPORT_YEAR = 2025
REPORT_WEEK = 25

# The settlement history is delivered in batches that start on these dates.
DELIVERY_DATES = (date(2025, 2, 1), date(2025, 5, 1))

# Merchants whose contracts are audited separately, mapped to store IDs (None means all stores).
CONTRACT_SCOPE = {
    "11111111-1": None,
    "22222222-2": None,
    "33333333-3": None,
    "99999999-9": ("100001", "100002", "100003"),
}

# Merchants whose targets are rechecked after month-end close.
MERCHANTS_UNDER_REVIEW = (
    "11111111-1",
    "22222222-2",
    "33333333-3",
    "44444444-4",
    "55555555-5",
)
