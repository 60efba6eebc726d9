"""Exact top-k search by inner product, for any number of queries and vectors.

Vectors are partitioned into shards and queries into blocks. Each task searches one shard's ball
tree for one block, and neither side is broadcast. Shards are searched in rounds of increasing size.
Each round uses the k-th best scores so far as thresholds, so it prunes more and returns only hits
that improve the result.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillproof.llm.ball_tree import INT64_MAX, NO_SCORE, TopKSearch, build_tree
from tillproof.llm.batches import as_matrix, group_by_vector_length
from tillproof.llm.columns import is_finite_vector
from tillproof.operators.layouts import create_empty_df
from tillproof.sources.scratch import materialize

RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "bigint",
}
ROUND_GROWTH_FACTOR = 15
# Limits the shuffle size per round, since each search gets a copy of its shard and its block.
SEARCHES_PER_ROUND = 8192
_HIT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.int64(), "vec_id": pa.int64()}
)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantised)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Vectors must contain integers; see :func:`quantise`. Scores are exact and saturate at the int64
    limits. Ties are broken by the smaller id. A query never matches its own id or vectors of a
    different length, and returns fewer than ``k`` rows if too few candidates remain.

    Rows with a null id, vector or component are ignored. Duplicate candidates are ranked separately.
    Queries are deduplicated, and distinct queries with the same id share a ranking. The result is
    empty if either input is empty.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")
    queries, num_blocks = _partition_evenly(
        _select_valid_vectors(queries, id_col, vector_col).distinct(),
        "block",
        block_rows,
    )
    candidates, num_shards = _partition_evenly(
        _select_valid_vectors(candidates, id_col, vector_col), "shard", shard_rows
    )
    top_hits = create_empty_df(queries.sparkSession, RESULT_SCHEMA)
    num_searched = 0
    while num_blocks and num_searched < num_shards:
        round_size = max(
            1, min(num_searched * ROUND_GROWTH_FACTOR, SEARCHES_PER_ROUND // num_blocks)
        )
        shard_ids = range(num_shards)[num_searched : num_searched + round_size]
        thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score", "vec_id"
        )
        round_queries = queries.join(thresholds, "id", "left").withColumn(
            "shard", _explode_range(shard_ids)
        )
        round_candidates = candidates.filter(
            F.col("shard").between(shard_ids[0], shard_ids[-1])
        )
        hits = (
            round_queries.groupBy("shard", "block")
            .cogroup(
                round_candidates.withColumn(
                    "block", _explode_range(range(num_blocks))
                ).groupBy("shard", "block")
            )
            .applyInArrow(
                partial(_search_shard, k, leaf_rows),
                "query_id bigint, score bigint, vec_id bigint",
            )
        )
        top_hits = materialize(
            _select_top_k(hits.unionByName(top_hits.drop("rank")), k),
            "best",
            replacing=top_hits,
        )
        num_searched = shard_ids.stop
    return top_hits


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<bigint>")
    )
    return typed.toDF("id", "vector").filter(
        F.isnotnull("id") & is_finite_vector(F.col("vector"))
    )


def _partition_evenly(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the rows with balanced, value-independent partition ids, and the partition count."""
    # Materialize so that every task reads the same generated id for a given row.
    materialized = materialize(
        df.withColumn("serial", F.monotonically_increasing_id()), "vectors"
    )
    num_partitions = ceil(materialized.count() / rows_per_partition)
    partition_id = F.pmod(F.xxhash64("serial"), max(num_partitions, 1)).cast("int")
    return (
        materialized.select("id", "vector", partition_id.alias(partition_col)),
        num_partitions,
    )


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).select(*RESULT_SCHEMA)


def _search_shard(
    k: int, leaf_rows: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    hit_tables = [_HIT_ARROW_SCHEMA.empty_table()]
    queries_by_length = group_by_vector_length(queries)
    for length, candidates in group_by_vector_length(shard).items():
        if (block := queries_by_length.get(length)) is None:
            continue
        thresholds = [
            block["score"].fill_null(NO_SCORE),
            block["vec_id"].fill_null(INT64_MAX),
        ]
        search = TopKSearch(
            block["id"].to_numpy(),
            as_matrix(block["vector"]),
            np.stack(thresholds, 1),
            k,
        )
        vectors = as_matrix(candidates["vector"])
        search.explore(
            build_tree(vectors, leaf_rows), candidates["id"].to_numpy(), vectors
        )
        hit_tables.append(pa.table(list(search.results()), schema=_HIT_ARROW_SCHEMA))
    return pa.concat_tables(hit_tables)
