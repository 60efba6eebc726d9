"""Exact decimal arithmetic on amounts and fees. Arguments are column names or SQL expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
WHOLE_AMOUNT_TYPE = "decimal(28,0)"
UNROUNDED_TYPE = "decimal(38,10)"
RATE_TYPE = "decimal(9,6)"
PERCENT_TYPE = "decimal(12,6)"
INDEXED_AMOUNT_TYPE = "decimal(18,6)"

# Commissions are charged with 19% value-added tax.
TAX_FACTOR = Decimal("1.19")


def net_of_tax(amount: str, tax_factor: Decimal = TAX_FACTOR) -> Column:
    """Return the amount net of tax, rounded to whole units (half away from zero)."""
    return F.expr(f"round(({amount}) / {Decimal(tax_factor):f}BD)")


def percent_of(percent: str, amount: str) -> Column:
    """Compute ``percent`` per cent of ``amount``, keeping all ten decimal places.

    Spark reduces a product's scale when its precision exceeds 38, so operands are narrowed first.
    """
    return F.expr(
        f"CAST(({percent}) * 0.01 AS decimal(12,8)) * CAST({amount} AS decimal(25,2))"
    )


def parse_percent(text: str) -> Column:
    """Parse a percentage like ``1.45`` or ``-0.5``; other formats, such as ``1,45``, yield null."""
    pattern = r"\A-?[0-9]{1,3}(\.[0-9]{1,6})?\z"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {RATE_TYPE}) END"
    )


def format_thousands(number: str) -> Column:
    """Format as an integer with ``.`` as the thousands separator, rounding half to even."""
    return F.expr(f"translate(format_number({number}, 0), ',', '.')")
