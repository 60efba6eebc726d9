"""Rate cards uploaded as CSV files: finding the latest, validating them and parsing their records.

``files`` has one row per file, with its ``file_path``, ``modified_at`` and ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import named_exprs
from tillproof.plans.rate_cards import prepare_rates
from tillproof.sources.csv_files import first_record, split_fields, split_records
from tillproof.sources.folders import has_suffix
from tillproof.sources.schemas import FILE_METADATA_SCHEMA, RATE_RECORD_SCHEMA

PROPOSALS_PREFIX = "propuestas/"

_REQUIRED_COLUMNS_EXPR = f"array({', '.join(map(repr, RATE_RECORD_SCHEMA))})"


def get_latest_file_per_folder(
    files: DataFrame, prefix: str = PROPOSALS_PREFIX
) -> DataFrame:
    """Return the CSV file count and latest CSV file for each folder directly under ``prefix``."""
    files_under_prefix = files.filter(
        F.col("file_path").startswith(prefix)
    ).withColumns(
        {
            "folder": F.expr(
                f"regexp_extract(substr(file_path, {len(prefix) + 1}), '^([^/]+)/')"
            ),
            "is_csv": has_suffix(".csv"),
        }
    )
    candidate_expr = """struct(TIMESTAMP_NTZ '1970-01-01' - modified_at AS age,
                          file_path, modified_at, bigint(length(content)) AS size_bytes)"""
    return (
        files_under_prefix.filter("folder <> ''")
        .selectExpr("folder", f"IF(is_csv, {candidate_expr}, NULL) AS candidate")
        .groupBy("folder")
        .agg(*named_exprs(candidates="count(candidate)", newest="min(candidate)"))
        .select("folder", "candidates", "newest.*")
        .drop("age")
    )


def decode_uploads(files: DataFrame) -> DataFrame:
    """Return each CSV file's ``status``, ``missing_columns``, ``header`` and decoded ``text``."""
    decoded = files.filter(has_suffix(".csv")).selectExpr(
        *FILE_METADATA_SCHEMA, "try_validate_utf8(CAST(content AS string)) AS text"
    )
    return (
        decoded.withColumn("first_record", _evaluate_once(first_record("text")))
        .withColumn("header", split_fields("first_record"))
        .selectExpr(
            "*", f"sort_array(array_except({_REQUIRED_COLUMNS_EXPR}, header)) AS absent"
        )
        .selectExpr(
            *FILE_METADATA_SCHEMA,
            """CASE WHEN text IS NULL THEN 'bad_encoding'
                    WHEN header IS NULL THEN 'empty'
                    WHEN size(absent) > 0 THEN 'missing_columns'
                    ELSE 'ok' END AS status""",
            "nullif(array_join(absent, ','), '') AS missing_columns",
            "header",
            "text",
        )
    )


def parse_upload_records(files: DataFrame) -> DataFrame:
    """Parse uploads into one row per record of each valid CSV file, and one row per invalid file.

    ``reason`` is null for records that can be loaded. Otherwise it identifies the error, and
    ``detail`` holds the missing columns or the raw record.
    """
    uploads = decode_uploads(files).withColumn(
        "records", _evaluate_once(split_records("text"))
    )
    records = uploads.selectExpr(
        "* EXCEPT (header, text, records)",
        "size(header) AS width",
        f"transform({_REQUIRED_COLUMNS_EXPR}, name -> int(array_position(header, name)) - 1) AS places",
        "IF(status = 'ok', slice(records, 2, size(records)), array(NULL)) AS records",
    )
    # Rebalance to spread a very large file's records across partitions before parsing their fields.
    parsed = (
        records.selectExpr(
            "* EXCEPT (records)", "posexplode(records) AS (position, record)"
        )
        .hint("rebalance", "file_path", "position")
        .withColumn("fields", _evaluate_once(split_fields("record")))
    )
    has_extra_fields = "status = 'ok' AND size(fields) > width"
    return parsed.selectExpr(
        *FILE_METADATA_SCHEMA,
        "IF(status = 'ok', position + 1, NULL) AS record_no",
        *(
            f"nullif(get(fields, places[{index}]), '') AS {name}"
            for index, name in enumerate(RATE_RECORD_SCHEMA)
        ),
        f"IF({has_extra_fields}, 'too_many_fields', nullif(status, 'ok')) AS reason",
        f"IF({has_extra_fields}, record, missing_columns) AS detail",
    )


def get_latest_proposals(files: DataFrame, prefix: str = PROPOSALS_PREFIX) -> DataFrame:
    """Return prepared rates from each folder's latest file, with ``file_path`` and ``record_no``."""
    latest_files = files.join(
        get_latest_file_per_folder(files, prefix), "file_path", "left_semi"
    )
    return prepare_rates(
        parse_upload_records(latest_files).filter("reason IS NULL"),
        ["file_path", "record_no"],
    )


def get_proposed_rates(files: DataFrame, prefix: str = PROPOSALS_PREFIX) -> DataFrame:
    """Return the fees proposed in each folder's latest file, deduplicated by ``join_key``.

    For duplicate keys, keep the last record of the file with the smallest path.
    """
    top_ranked_expr = (
        "min(struct(file_path, -record_no, fee_card_present, fee_card_not_present))"
    )
    return (
        get_latest_proposals(files, prefix)
        .groupBy("join_key")
        .agg(*named_exprs(winner=top_ranked_expr))
        .select("join_key", "winner.fee_card_present", "winner.fee_card_not_present")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))
