"""CLI entry point: ``python -m tillproof <command> --data <folder> --output <folder> ...``."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

import tillproof
from tillproof import commands
from tillproof.jobs.audit_settings import AuditSettings, parse_source
from tillproof.jobs.failures import record_failure
from tillproof.plans.classification import Configuration
from tillproof.plans.cost_feeds import Source
from tillproof.queries import catalogue
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS
from tillproof.sources.stored_tables import IdBuckets
from tillproof.sources.tables import Tables
from tillproof.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def month(text: str) -> date:
    """Parse ``yyyy-MM`` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def source(text: str) -> Source:
    """Parse a source from a feed name or a JSON table definition."""
    with _as_usage_error():
        return parse_source(json.loads(text) if text.startswith("{") else text)


def settings(path: str) -> AuditSettings:
    """Load and validate a JSON settings file."""
    with _as_usage_error():
        return AuditSettings.from_json(Path(path).read_text(encoding="utf-8"))


def number(text: str) -> Decimal:
    """Parse an exact decimal such as ``1.19``."""
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    return Decimal(text)


def buckets(text: str) -> IdBuckets:
    """Parse ``WIDTHxCOUNT`` into an id bucket partitioner."""
    width, count = map(int, text.split("x"))
    return IdBuckets(width, count)


def configuration(text: str) -> Configuration:
    """Parse the expected segment configuration from a JSON object that overrides the defaults."""
    return Configuration(**json.loads(text))


def location(text: str) -> tuple[str, str]:
    """Parse ``NAME=LOCATION`` into an input table name and its location."""
    name, table_location = text.split("=", 1)
    if name not in INPUT_TABLE_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"choose the table from {', '.join(INPUT_TABLE_SCHEMAS)}"
        )
    return name, table_location


OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "date under which results are published",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "last day of the running month that counts",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "first transaction day (default: %(default)s)",
    },
    "month": {"type": month, "help": "yyyy-MM (default: the running month)"},
    "week": {"type": int, "help": "ISO week for which the reports were exported"},
    "loaded_before": {
        "type": datetime.fromisoformat,
        "help": "leave later loads for the next run",
    },
    "delivered": {
        "nargs": "+",
        "help": "new settlement files, whose ids may have come before",
    },
    "rate_folder": {
        "help": "folder whose newest CSV is the rate card (default: table rate_card)"
    },
    "settings": {
        "type": settings,
        "help": "JSON file with the settings that differ from usual",
    },
    "tax_factor": {
        "type": number,
        "help": "commission over net fee (default: %(default)s)",
    },
    "foreign_amex_issuer": {"help": "issuer shown for AMEX cards from abroad"},
    "foreign_issuers": {
        "nargs": "*",
        "help": "issuers whose sales count as international",
    },
    "lowest_valid": {
        "type": number,
        "help": "lowest valid target (default: %(default)s)",
    },
    "view": {"help": "name in Spark's catalog that shows this and every later refresh"},
    "buckets": {
        "type": buckets,
        "help": "WIDTHxCOUNT of a new table's id buckets: 262144x1024",
    },
    "folder": {"help": "folder of files to read (default: table landing_files)"},
    "blank_is_zero": {
        "action": "store_true",
        "help": "count blank and text cells as zero",
    },
    "scope": {
        "type": json.loads,
        "help": 'JSON: {"<merchant>": null or ["<store>", ...], ...}',
    },
    "excluded_classes": {
        "nargs": "*",
        "help": "error classes to leave out of the audit",
    },
    "excluded_types": {"nargs": "*", "help": "transaction types that need no target"},
    "merchants": {"nargs": "*", "help": "merchants to check (default: all)"},
    "sources": {
        "type": source,
        "nargs": "+",
        "help": "feed names, or tables described in JSON",
    },
    "expected": {
        "type": configuration,
        "help": 'JSON: {"<segmentation column>": <value>, ...}',
    },
    "feed": {"type": source, "help": "RECHAZOS (default) or CHECKIN"},
    "source_table": {"help": "warehouse table that holds the feed"},
    "target_table": {"help": "warehouse table whose rows are replaced"},
    "path": {"help": "the table's folder, relative to --output"},
    "job": {"choices": commands.STREAMS},
    "every": {
        "help": "keep running at an interval such as '5 minutes' (default: catch up, stop)"
    },
    "name": {
        "choices": catalogue.all_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On failure, record the error under ``<output>/failures`` and return 1."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    handler = options.pop("run")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tillproof.__name__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillproof {name}").getOrCreate()
    try:
        warehouse = _connect_warehouse(spark, options.pop("connection"))
        tables = Tables(
            spark, options.pop("data"), dict(options.pop("table")), warehouse
        )
        handler(tables, output, **options)
    except Exception as error:
        log.exception("%s failed", name)
        record_failure(spark, output, name, error)
        return 1
    log.info("%s finished; see %s", name, output)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in :mod:`tillproof.commands`."""
    parser = argparse.ArgumentParser(prog="tillproof", description=tillproof.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in catalogue.get_public_functions(commands).items():
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        _add_options(
            subparsers.add_parser(name.replace("_", "-"), **help_kwargs), handler
        )
    return parser


@contextmanager
def _as_usage_error() -> Iterator[None]:
    """Re-raise I/O and value errors as ``ArgumentTypeError`` so argparse shows their message."""
    try:
        yield
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _connect_warehouse(spark: SparkSession, path: Path | None) -> Warehouse | None:
    """Configure JDBC from a file, keeping passwords out of process lists and shell history."""
    return path and Warehouse(spark, **json.loads(path.read_text(encoding="utf-8")))


def _add_options(parser: argparse.ArgumentParser, handler: Callable) -> None:
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--data", default=".", help="folder with one <name>.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="folder for tables, alerts and reports"
    )
    parser.add_argument(
        "--table",
        type=location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="read one table from another path, or from table:, warehouse:, stored: or files:...",
    )
    parser.add_argument(
        "--connection",
        type=Path,
        help='JSON file with the warehouse\'s "url" and "properties"',
    )
    for parameter in list(inspect.signature(handler).parameters.values())[2:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            **OPTIONS[parameter.name],
        )
