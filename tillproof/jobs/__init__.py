"""Idempotent batch jobs that run the plans and publish their results."""
