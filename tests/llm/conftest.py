from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose, table


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic plans on large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession):
    """Edge cases: nulls in every column, blank and very long texts, duplicate rows and ids."""
    rows = [
        (1, generate_prose(1), "en", "web"),
        (1, generate_prose(1), "en", "web"),
        (2, generate_prose(2), None, "web"),
        (2, generate_prose("another"), "de", None),
        (3, None, "en", "web"),
        (4, "", "en", "books"),
        (5, " \n\t", "en", "books"),
        (6, generate_prose(6, words=60_000), "fr", "books"),
        (None, generate_prose("unnamed"), "en", "web"),
        (None, None, None, None),
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)
