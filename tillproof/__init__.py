"""Audits, reconciliations and cost consolidation for card-payment data, on Spark."""

__version__ = "0.1.0"
