"""Group near-duplicate embeddings with sorted projection passes, then count links exactly per group.

Identical vectors are deduplicated into one row with a copy count, and no step emits all pairs
within a group.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import is_finite_vector, let
from tillproof.llm.components import assign_components, with_component_id
from tillproof.llm.projection_passes import (
    find_large_bucket_edges,
    find_neighbour_edges,
    passes_needed,
    prefix_bits,
    l2_normalise_rows,
)
from tillproof.operators.graphs import find_component_roots
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.scratch import materialize

# Prevents rounding errors from placing a borderline vector in the core of its component.
_CORE_MARGIN = 1e-9
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = None,
    window: int = 256,
    recall: float = 0.999,
    count_links: bool = True,
    slice_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity is at least ``min_cosine``, their vectors have
    the same dimension and their ``label`` values, if a column is given, are equal and not null.
    There are no false positives. Enough passes are run to find a pair at the threshold with
    probability ``recall``, and closer pairs with higher probability, however the vectors cluster.
    ``component_id`` is the minimum id reachable through the detected links, and that row is marked
    ``kept``. ``n_links`` counts all links within the component, including those outside every
    window, and is omitted if ``count_links`` is false. Apart from link counting, runtime is linear
    in rows and passes, except in a dense cluster that does not form a single component, where it
    grows with the cluster size times the number of its vectors outside the largest component.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Duplicate rows link to each other, and rows that tie for the minimum id are all kept. A row with
    a null id links normally but is never kept. Empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and min(window, slice_rows) > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and sizes be positive"
        )
    df = embeddings.select(id_col, label or F.lit(0), vector_col).toDF(
        "id", "label", "vector"
    )
    is_valid = (
        F.isnotnull("label")
        & is_finite_vector(F.col("vector"))
        & F.exists("vector", lambda x: x != 0)
    )
    # Join rows back to their points on a 128-bit hash to avoid shuffling their vectors.
    digest = {
        name: F.xxhash64(F.lit(name), "label", "vector") for name in _DIGEST_COLUMNS
    }
    valid_df = df.filter(is_valid).withColumns(digest)
    points = _distinct_points(valid_df)
    (max_group_size,) = points.groupBy("group").count().agg(F.max("count")).first()
    n_passes = passes_needed(max_group_size or 0, window, min_cosine, recall)
    roots = find_component_roots(
        find_neighbour_edges(points, min_cosine, window, n_passes, seed)
    )
    if n_bits := prefix_bits(max_group_size or 0, window):
        missed_edges = find_large_bucket_edges(
            points, roots, min_cosine, window, n_bits, n_passes, slice_rows, seed
        )
        if not missed_edges.isEmpty():
            roots = find_component_roots(union_by_name(roots, missed_edges))

    components = with_component_id(
        assign_components(points.drop("label", "vector", "group"), roots)
    )
    if count_links:
        with_counts = components.join(
            _link_counts(points, roots, min_cosine, slice_rows), "node", "left"
        )
        components = with_counts.selectExpr(
            "*", "copies - 1 + nvl(links, 0) AS n_links"
        )
    assigned_df = splittable_join(
        valid_df.select("id", *_DIGEST_COLUMNS), components.drop("id"), _DIGEST_COLUMNS
    )
    invalid_df = df.filter(~is_valid).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return union_by_name(assigned_df, invalid_df).select(
        F.col("id").alias(id_col),
        *(["n_links"] if count_links else []),
        "component_id",
        F.expr("nvl(id = component_id, false) AS kept"),
    )


def _distinct_points(df: DataFrame) -> DataFrame:
    """Deduplicate by label and vector and assign ``node`` ids. Links stay within a ``group``."""
    deduplicated = df.groupBy(*_DIGEST_COLUMNS, "label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    points = deduplicated.selectExpr(
        "*",
        "xxhash64(label, size(vector)) AS group",
        "monotonically_increasing_id() AS node",
    )
    return materialize(points, "points")


def _link_counts(
    points: DataFrame, roots: DataFrame, min_cosine: float, slice_rows: int
) -> DataFrame:
    """Count each non-isolated ``node``'s ``links`` to rows with a different vector.

    A component's core is the vectors within half the threshold angle of its centroid. Core vectors
    all link to each other, so they only need counting. Only pairs involving the fringe (non-core
    vectors) are compared.
    """
    all_nodes = union_by_name(
        roots, roots.selectExpr("parent AS node", "parent").distinct()
    )
    members = points.join(all_nodes, "node").selectExpr(
        "node", "parent", "copies", "vector"
    )
    members = _with_core_flag(materialize(members, "members"), min_cosine)
    sizes = members.groupBy("parent").agg(
        F.expr("sum(copies) FILTER (WHERE is_core) AS core_rows"),
        F.ceil(F.count("*") / slice_rows).alias("slices"),
        F.ceil(F.count_if(~F.col("is_core")) / slice_rows).alias("fringe_slices"),
    )
    with_sizes = splittable_join(members, materialize(sizes, "sizes"), "parent")
    core_links = with_sizes.filter("is_core").selectExpr(
        "node", "core_rows - copies AS links"
    )
    # Each tile compares a fringe slice (queries) with a slice of the whole component (candidates).
    queries = with_sizes.filter("NOT is_core").selectExpr(
        "*",
        "true AS is_asking",
        "pmod(xxhash64(node), fringe_slices) AS fringe_slice",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    candidates = with_sizes.filter("fringe_slices > 0").selectExpr(
        "*",
        "false AS is_asking",
        "explode(sequence(0, fringe_slices - 1)) AS fringe_slice",
        "pmod(xxhash64(node), slices) AS slice",
    )
    tiles = union_by_name(queries, candidates).drop(
        "core_rows", "slices", "fringe_slices"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(tile, min_cosine)

    by_tile = tiles.groupBy("parent", "fringe_slice", "slice")
    fringe_links = by_tile.applyInArrow(count_tile_links, "node bigint, links bigint")
    return (
        union_by_name(core_links, fringe_links)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    centroids = (
        members.select("parent", F.posexplode(_l2_normalise(F.col("vector"))))
        .groupBy("parent", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("parent")
        .agg(
            _l2_normalise(F.expr("sort_array(collect_list((pos, total))).total")).alias(
                "centre"
            )
        )
    )
    # Materialize so that all members see the same centroid: floating-point sums depend on order.
    with_centroids = splittable_join(
        members, materialize(centroids, "centres"), "parent"
    )
    cosine = _dot(_l2_normalise(F.col("vector")), F.col("centre"))
    is_core = cosine >= math.cos(math.acos(min_cosine) / 2) + _CORE_MARGIN
    flagged = with_centroids.withColumn("is_core", F.coalesce(is_core, F.lit(False)))
    return materialize(flagged.drop("centre"), "members")


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: F.try_divide(x, d)))

    scaled = divide(
        vector, F.array_max(F.transform(vector, lambda x: F.abs(x))).cast("double")
    )
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _count_links_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = l2_normalise_rows(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_query = tile["is_asking"].to_numpy()
    is_core = tile["is_core"].to_numpy()
    is_linked = unit_vectors[is_query] @ unit_vectors[~is_query].T >= min_cosine
    is_linked &= nodes[is_query, None] != nodes[~is_query]
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[is_query] = is_linked @ copies[~is_query]
    # Count for core candidates only; fringe nodes are counted in the tiles where they are queries.
    link_counts[~is_query] = copies[is_query] @ is_linked * is_core[~is_query]
    return pa.table({"node": nodes, "links": link_counts}).filter(link_counts > 0)
