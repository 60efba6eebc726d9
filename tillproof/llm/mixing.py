"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Weighting each dimension independently misses the targets because the dimensions are correlated:
downsampling a source also downsamples its main language. Iterative proportional fitting (raking)
adjusts each dimension in turn until they converge. Only built-in Spark expressions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import let, temp_column_name, deterministic_uniform
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.scratch import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FixedShares:
    """Explicit target token shares by value, where ``None`` matches null.

    Shares are normalised to sum to 1 over the values that have tokens. Other values are excluded.
    """

    by_value: Mapping[object, float]

    def __post_init__(self):
        if any(share < 0 for share in self.by_value.values()):
            raise ValueError("shares must not be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        cases = (
            F.when(value.eqNullSafe(name) & (tokens > 0), float(share))
            for name, share in self.by_value.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class TemperatureShares:
    """Target shares proportional to each value's token count raised to ``exponent``.

    An exponent of 1 preserves the original distribution, and 0 makes it uniform.
    """

    exponent: float

    def weight(self, value: Column, tokens: Column) -> Column:
        return F.when(tokens > 0, F.pow(tokens, float(self.exponent))).otherwise(0.0)


Target = FixedShares | TemperatureShares


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens_col: str = "n_tokens",
    draw_by: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Sample ``fraction`` of all tokens and return the sampled rows with their ``probability``.

    ``targets`` names the columns to balance; null is treated as a regular value. Rows are sampled
    without replacement by hashing their ``draw_by`` columns, so the sample is reproducible on any
    cluster and duplicate rows are kept or dropped together. Rows with a null or zero ``tokens_col``
    carry no weight and are sampled at the same rate as other rows with the same combination of
    values. Empty input gives an empty sample.
    """
    join_keys = {temp_column_name("value"): column for column in targets}
    keyed = docs.withColumns({key: F.col(column) for key, column in join_keys.items()})
    cells = calibrate_probabilities(
        keyed, dict(zip(join_keys, targets.values())), fraction, tokens_col
    )
    probabilities = cells.select(*join_keys, "probability")
    joined = splittable_join(
        keyed.drop("probability"), probabilities, list(join_keys), match_nulls=True
    )
    return joined.filter(
        deterministic_uniform(seed, *draw_by) < F.col("probability")
    ).drop(*join_keys)


def calibrate_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Return ``tokens`` and sampling ``probability`` for each combination of target column values.

    Probabilities are capped at 1, so a value with fewer tokens than its target keeps them all, and
    one with no tokens gets 0. Raking stops once an iteration over all dimensions reallocates less
    than ``tolerance`` of the sample's tokens, or with a warning after ``max_iterations``. If
    targets conflict, the last one takes precedence.

    The documents are scanned once. Raking runs on the token totals per combination, which stay
    distributed.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError("mixing needs a target and a fraction above 0 and up to 1")
    dimensions = {
        f"value_{index}": target for index, target in enumerate(targets.values())
    }
    counts = docs.select(*targets, F.greatest(tokens_col, F.lit(0))).toDF(
        *dimensions, "tokens"
    )
    totals = counts.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens"))
    cells = checkpoint = materialize(
        totals.withColumn("probability", F.lit(float(fraction))), "cells"
    )
    token_budget, tokens_per_weight = _compute_token_budget(cells, dimensions, fraction)
    for _ in range(max_iterations):
        cells = cells.withColumn("earlier", F.col("probability"))
        for name, target in dimensions.items():
            target_tokens = target.weight(
                F.col(name), F.sum("tokens")
            ) * tokens_per_weight.get(name, 0.0)
            cells = checkpoint = materialize(
                _rake(cells, name, target_tokens), "cells", replacing=checkpoint
            )
        (token_delta,) = cells.selectExpr(
            "sum(tokens * abs(probability - earlier))"
        ).first()
        if (token_delta or 0) <= tolerance * token_budget:
            break
    else:
        _log.warning("The mixture has not settled after %d sweeps", max_iterations)
    dimension_cols = (
        F.col(name).alias(column) for name, column in zip(dimensions, targets)
    )
    return cells.select(*dimension_cols, "tokens", "probability")


def topic_by_keywords(
    words: Column, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the topic with the most distinct keywords in ``words``, or ``default`` if none match.

    Ties go to the first topic listed. Use this to balance by topic when a corpus has no labels.
    """

    def build_candidate(topic: str, hits: Column, index: int) -> Column:
        return F.struct(
            hits.alias("hits"), F.lit(-index).alias("rank"), F.lit(topic).alias("name")
        )

    def select_best_topic(matches: Column) -> Column:
        candidates = (
            build_candidate(
                topic, F.size(F.array_intersect(matches, F.lit(list(terms)))), index
            )
            for index, (topic, terms) in enumerate(keywords.items(), start=1)
        )
        return F.greatest(build_candidate(default, F.lit(0), 0), *candidates)["name"]

    all_keywords = [word for terms in keywords.values() for word in terms]
    return let(F.array_intersect(words, F.lit(all_keywords)), select_best_topic)


def _compute_token_budget(
    cells: DataFrame, dimensions: Mapping[str, Target], fraction: float
) -> tuple[float, dict[str, float]]:
    """Return the sample's token budget and the tokens per unit of weight for each dimension."""
    marginals = (
        cells.groupBy(name).agg(
            F.lit(name).alias("dimension"),
            F.sum("tokens").alias("available"),
            target.weight(F.col(name), F.sum("tokens")).alias("weight"),
        )
        for name, target in dimensions.items()
    )
    totals = (
        union_by_name(*marginals)
        .groupBy("dimension")
        .sum("available", "weight")
        .collect()
    )
    budget = fraction * max((available for _, available, _ in totals), default=0)
    return budget, {name: budget / weight for name, _, weight in totals if weight}


def _rake(cells: DataFrame, dimension: str, target_tokens: Column) -> DataFrame:
    """Rescale probabilities so the expected tokens per dimension value match ``target_tokens``."""
    factor = F.coalesce(
        F.try_divide(target_tokens, F.expr("sum(tokens * probability)")), F.lit(0.0)
    )
    factors = cells.groupBy(dimension).agg(factor.alias("factor"))
    joined = splittable_join(cells, factors, dimension, match_nulls=True)
    return joined.withColumn(
        "probability", F.expr("least(probability * factor, 1)")
    ).drop("factor")
