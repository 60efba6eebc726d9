"""Queries that run each corpus operator on a full table, configured by :mod:`tillproof.llm.recipe`.

``sql/`` holds DuckDB reference implementations of some queries; the tests compare the results.
"""

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.llm import (
    boilerplate,
    embedding_dedup,
    pii,
    recipe,
    simhash,
    top_k,
    url_filter,
    warc,
)
from tillproof.llm.recipe import read_table
from tillproof.sources.scratch import create_scratch_dir


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, create_scratch_dir(spark, "warc"))
    records = warc.resolve_revisits(warc.read_archives(archives, with_payloads=False))
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to meet the token targets for each source, language and topic."""
    return recipe.build_mixture(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across a site's documents, using ``source`` as the site."""
    docs = boilerplate.drop_boilerplate(
        read_table(spark, data_dir, "documents"), F.col("source")
    )
    return docs.select("doc_id", "source", "text", "n_lines", "n_dropped")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    digests = _token_digests(recipe.load_codec().round_trip("text"))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label, its group, and whether it is kept."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(
        embeddings, recipe.MIN_COSINE, label="label"
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's top five vectors by inner product, using every fiftieth id as a query."""
    vector = top_k.quantise(F.col("embedding"), recipe.QUANTISATION_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % recipe.QUERY_ID_STEP == 0)
    return top_k.top_k(queries, vectors, recipe.NUM_NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, recipe.ALLOWED_URLS, recipe.BLOCKED_URLS
    ).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    docs = read_table(spark, data_dir, "documents")
    doc_spans = docs.select("doc_id", pii.find_spans(F.col("text")).alias("found"))
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = recipe.quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def sql(name: str) -> str:
    """Load the DuckDB SQL for the named query."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _format_spans(spans: Column) -> Column:
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")


def _token_digests(round_trip: Column) -> Column:
    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids, texts in (batch.flatten() for batch in batches):
            packed_ids = (row.values.to_numpy().astype("<u4") for row in token_ids)
            columns = {
                "n_tokens": pc.list_value_length(token_ids).cast(pa.int64()),
                "ids_sha256": _sha256(packed_ids),
                "decoded_sha256": _sha256(text.as_buffer() for text in texts),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return compute_digests(round_trip)


def _sha256(buffers: Iterator) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
