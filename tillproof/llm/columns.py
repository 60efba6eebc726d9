"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every
    element of an array. Spark would otherwise re-evaluate the expression per element.
    """
    return F.transform(F.array(value), body)[0]


def powers_of_two(limit: Column) -> Column:
    """Return the array 1, 2, 4, ... ending at the first power of two that is at least ``limit``."""
    exponents = F.sequence(
        F.lit(0), F.ceil(F.log2(F.greatest(limit, F.lit(1)))).cast("int")
    )
    return F.transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1), stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite elements."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))
