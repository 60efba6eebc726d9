"""Expressions for merchant tax ids (``body-checkdigit``) and the rate lookup key."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_key(
    merchant_body: Column | str, mcc: str, brand: str, category: str
) -> Column:
    """Concatenate the four pricing attributes with ``-``; return null if any is null."""
    return F.concat(
        merchant_body, F.expr(f"concat('-', {mcc}, '-', {brand}, '-', {category})")
    )


def tax_id_body(tax_id: str) -> Column:
    """Return the tax id without its dash and check digit."""
    return F.expr(f"left({tax_id}, length({tax_id}) - 2)")


def is_well_formed(tax_id: str) -> Column:
    """Check whether the tax id consists of digits, a dash, and one digit or ``K``."""
    return F.expr(rf"{tax_id} RLIKE r'\A[0-9]+-[0-9K]\z'")


def clean_tax_id(text: str) -> Column:
    """Normalise a tax id, ignoring dots, dashes and spaces; return null if malformed."""
    stripped = f"translate({text}, 'k.- ', 'K')"
    return F.expr(
        rf"""CASE WHEN {stripped} RLIKE r'\A[0-9]+[0-9K]\z'
             THEN concat(left({stripped}, length({stripped}) - 1), '-', right({stripped}, 1)) END"""
    )


def check_digit(body: str) -> Column:
    """Compute the modulo-11 check character of a digit string, weighted 2 to 7 from the right."""
    digits = f"regexp_extract_all(reverse({body}), '[0-9]', 0)"
    weighted = f"transform({digits}, (digit, place) -> CAST(digit AS int) * (2 + pmod(place, 6)))"
    return F.expr(
        f"substr('0123456789K', 1 + pmod(-aggregate({weighted}, 0L, (a, b) -> a + b), 11), 1)"
    )
