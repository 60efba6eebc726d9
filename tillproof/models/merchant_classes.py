"""Predict merchant classes from peer groups to find misclassifications beyond the watch list."""

from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.plans.fee_charges import UNKNOWN_MCC
from tillproof.sources.scratch import materialize

# Grouping keys that define peer groups, from the most specific to all merchants.
PEER_GROUPS = (
    ("main_mcc", "ticket_band", "remote_band"),
    ("main_mcc",),
    ("left(main_mcc, 2)",),
    ("ticket_band", "remote_band"),
    (),
)

# Lower bound of the 95% Wilson score interval for the share of peers that vote for a class.
_WILSON_LOWER_BOUND = (
    "(votes + 1.92 - 1.96 * sqrt(votes * (1 - votes / peers) + 0.96)) / (peers + 3.84)"
)


def build_merchant_features(
    settlements: DataFrame, facts: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Compute each merchant's most frequent known MCC, ticket size band and sales channel."""
    transaction_attrs = facts.groupBy("transaction_code").agg(
        *named_exprs(
            mcc=f"max(nullif(mcc_code, {UNKNOWN_MCC}))",
            is_remote="bool_or(card_present_flag = 'No')",
        )
    )
    valid_settlements = settlements.filter("merchant_id IS NOT NULL")
    return (
        splittable_join(
            valid_settlements, transaction_attrs, "transaction_code", "left"
        )
        .groupBy("merchant_id", "mcc")
        .agg(
            *named_exprs(payouts="count(*)", remote="count_if(is_remote)"),
            *sums_or_zero("bigint", doublings="floor(log2(1 + abs(gross_amount)))"),
        )
        .groupBy("merchant_id")
        .agg(
            *sums_or_zero("bigint", "payouts"),
            *named_exprs(
                main_mcc="max(struct(mcc IS NOT NULL, payouts, mcc)).mcc",
                ticket_band="sum(doublings) div sum(payouts)",
                remote_band="2 * sum(remote) > sum(payouts)",
            ),
        )
        .filter(f"payouts >= {min_rows:d}")
    )


def predict_classes(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each merchant's recorded class and its highest-confidence peer group prediction.

    Predictions are leave-one-out: a merchant's own vote is excluded. This removes at most one vote
    from the top class, so only the top two classes of each group are needed.
    """
    recorded_classes = (
        segments.groupBy(*named_exprs(merchant_id="rut_comercio"))
        .agg(
            *named_exprs(
                recorded_class="min(clasificacion_final)",
                other="max(clasificacion_final)",
            )
        )
        .filter("recorded_class = other")
    )
    merchants = materialize(
        features.join(recorded_classes, "merchant_id", "left"), "merchant-traits"
    )
    group_keys = (
        f"to_json(struct({', '.join([str(index), *group_cols])}))"
        for index, group_cols in enumerate(PEER_GROUPS)
    )
    members = merchants.selectExpr(
        "merchant_id",
        "recorded_class",
        f"explode(array({', '.join(group_keys)})) AS peer_group",
    )
    labelled_members = members.filter("recorded_class IS NOT NULL")
    top_classes = (
        labelled_members.groupBy("peer_group", *named_exprs(candidate="recorded_class"))
        .agg(*named_exprs(votes="count(*)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY peer_group ORDER BY votes DESC, candidate) AS place",
        )
        .filter("place <= 2")
        .join(
            labelled_members.groupBy("peer_group").agg(*named_exprs(peers="count(*)")),
            "peer_group",
        )
    )
    scored_candidates = (
        splittable_join(members, top_classes, "peer_group")
        .selectExpr(
            "* EXCEPT (votes, peers)",
            "votes - int(candidate <=> recorded_class) AS votes",
            "peers - int(recorded_class IS NOT NULL) AS peers",
        )
        .filter("votes > 0")
        .selectExpr("*", f"struct(-{_WILSON_LOWER_BOUND}, candidate) AS opinion")
    )
    return (
        union_by_name(
            scored_candidates, merchants.select("merchant_id", "recorded_class")
        )
        .groupBy("merchant_id", "recorded_class")
        .agg(*named_exprs(predicted_class="min(opinion).candidate"))
        .selectExpr(
            "*", "coalesce(predicted_class <> recorded_class, false) AS disagrees"
        )
    )
