"""Period labels, billing calendars and strict date parsing.

Nothing here depends on the session time zone or the system clock.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names used in alert titles.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Rate-card values meaning "no end date", and the sentinel date they map to.
OPEN_END_SPELLINGS = ("inf", "infinity", "Inf", "Infinity")
OPEN_END_DATE = date(2050, 12, 31)


def local_time(moment: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; a date is treated as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def format_sql_dates(days: Iterable[date]) -> str:
    """Format dates as comma-separated SQL literals."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)


def month_label(date_expr: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.expr(f"left(CAST(CAST({date_expr} AS date) AS string), 7)")


def billing_sunday(date_expr: str) -> Column:
    """Return the first Sunday on or after the date."""
    return F.expr(f"next_day(date_sub(CAST({date_expr} AS date), 1), 'SUN')")


def cutoff_billing_sunday(date_expr: str) -> Column:
    """Return the billing Sunday for the date, using a Thursday cutoff."""
    return F.expr(
        f"date_add(next_day(date_sub(CAST({date_expr} AS date), 1), 'THU'), 3)"
    )


def parse_date(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null if malformed or invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS date) END"
    )


def parse_end_date(text: str) -> Column:
    """Parse like :func:`parse_date`, but map open-ended values to :data:`OPEN_END_DATE`."""
    return F.when(F.expr(text).isin(*OPEN_END_SPELLINGS), OPEN_END_DATE).otherwise(
        parse_date(text)
    )


def format_month_title(month: date) -> str:
    """Format the month and year in Spanish, such as ``Mayo 2025``."""
    return f"{SPANISH_MONTHS[month.month - 1]} {month.year}"


def month_bounds(month: date, as_of: date) -> tuple[date, date]:
    """Return a month's start and exclusive end, cut off after ``as_of`` if it is in that month."""
    month_start = month.replace(day=1)
    if as_of.replace(day=1) == month_start:
        return month_start, as_of + timedelta(days=1)
    return month_start, (month_start + timedelta(days=31)).replace(day=1)
