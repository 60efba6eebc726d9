"""Build the next rate card from merchants' proposals, trimming the current rates they overlap."""

from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.schemas import RATE_RECORD_SCHEMA

_REJECTION_REASON_EXPR = """CASE WHEN join_key IS NULL THEN 'incomplete_key'
                 WHEN start_date IS NULL OR end_date IS NULL THEN 'unreadable_date'
                 WHEN fee_card_present IS NULL OR fee_card_not_present IS NULL THEN 'unreadable_fee'
                 WHEN start_date > end_date THEN 'reversed_period' END"""


def validate_proposals(proposals: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, which is null for the one accepted proposal per key.

    Among a key's valid proposals, the last record of the file with the smallest path is accepted.
    """
    validated = proposals.selectExpr(
        "*",
        f"{_REJECTION_REASON_EXPR} AS fault",
        "struct(file_path, -record_no AS lateness) AS precedence",
    )
    top_ranked = (
        validated.filter("fault IS NULL")
        .groupBy("join_key")
        .agg(*named_exprs(best="min(precedence)"))
    )
    return splittable_join(validated, top_ranked, "join_key", "left").selectExpr(
        *proposals.columns,
        "coalesce(fault, IF(precedence = best, NULL, 'outranked')) AS reason",
    )


def build_next_rate_card(
    current_rates: DataFrame, accepted_proposals: DataFrame
) -> DataFrame:
    """Build the new rate card, with each row's ``origin``: ``proposed``, ``trimmed`` or ``kept``.

    A current rate that overlaps its key's accepted proposal is trimmed to the days outside it.
    """
    proposed_periods = accepted_proposals.selectExpr(
        "join_key", "start_date AS first_day", "end_date AS last_day"
    )
    overlaps = "start_date <= last_day AND first_day <= end_date"
    remaining_periods = f"""IF(start_date <= end_date AND {overlaps},
        filter(array(struct(start_date, first_day - 1 AS end_date, 'trimmed' AS origin),
                     struct(last_day + 1 AS start_date, end_date, 'trimmed' AS origin)),
               part -> part.start_date <= part.end_date),
        array(struct(start_date, end_date, 'kept' AS origin)))"""
    trimmed_rates = splittable_join(
        current_rates, proposed_periods, "join_key", "left"
    ).selectExpr("* EXCEPT (start_date, end_date)", f"inline({remaining_periods})")
    rate_card = union_by_name(
        trimmed_rates, accepted_proposals.selectExpr("*", "'proposed' AS origin")
    )
    return rate_card.select(*RATE_RECORD_SCHEMA, "join_key", "origin")
