"""Helpers for building small synthetic corpora and comparing rows regardless of order."""

import random
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillproof.llm import queries

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
LABELS_SCHEMA = "doc_id bigint, quality int"
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "node",
        "parent",
        "component",
        "component_id",
        "copies",
        "count",
        "key",
        "group",
    ),
    *(
        "fingerprint",
        "vector",
        "score",
        "rank",
        "shard",
        "block",
        "target",
        "statistics",
    ),
    *(
        "host",
        "path",
        "rule",
        "lines",
        "line_key",
        "pages",
        "n_lines",
        "payload",
        "original",
    ),
    *(
        "probability",
        "tokens",
        "n_tokens",
        "topic",
        "factor",
        "coded",
        "x",
        "a.b",
        "two words",
    ),
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns
    )
    return rows.withColumns(
        dict.fromkeys(extra_columns, F.create_map(F.lit("extra"), F.lit(1)))
    )


def write_data_dir(folder: object, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def generate_prose(seed: object, words: int = 80) -> str:
    """Generate sentences of random words, with different text for each seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    sentences = (
        " ".join(generate_word() for _ in range(10)) for _ in range(words // 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately corrupted test prose: repeated words, all caps or symbol noise."""
    words = generate_prose(seed).split()
    variants = (
        words[:2] * 40,
        [f"{w.upper()}!!" for w in words],
        [f"{w}###" for w in words],
    )
    return " ".join(variants[seed % 3])


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_query_matches_sql(
    spark: SparkSession, name: str, data_dir: str, source: str
) -> None:
    connection = duckdb.connect()
    connection.register(
        source, spark.read.parquet(f"{data_dir}/{source}.parquet").toArrow()
    )
    reference = connection.sql(queries.sql(name))
    df = getattr(queries, name)(spark, data_dir)
    assert df.columns == reference.columns
    assert to_multiset(df) == to_multiset(reference.fetchall()) != Counter()


def min_reachable_ids(
    ids: Sequence[int], neighbours: Sequence[Iterable[int]]
) -> list[int]:
    """Return the smallest id in each node's connected component; ``neighbours`` holds indices."""
    component_ids = [None] * len(ids)
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = ids[start]
                stack.extend(neighbours[node])
    return component_ids
