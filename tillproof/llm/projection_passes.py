"""Vector similarity search using random-projection LSH and sorted-neighbour comparison.

Each pass hashes a vector to the signs of 64 random projections and sorts by that signature. Similar
vectors tend to share a long prefix and therefore sort close together (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). The sorted rows are split into blocks by
position rather than by hash, so the cost of a pass is unaffected by skew.

Vectors in the same group that share a signature prefix form a bucket. In a dense cluster, a bucket
can exceed the neighbour window, and is then compared exhaustively in tiles of bounded size. Every
pair that shares a prefix is therefore covered, and recall does not depend on the other vectors.

The passes shuffle an int8-quantised sketch of each vector along with its angular error. By the
triangle inequality, this decides every pair except those near the threshold. Only those rows are
joined back to their full vectors, so the result matches a full double-precision comparison.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.batches import as_matrix, group_by_vector_length
from tillproof.llm.components import assign_components
from tillproof.operators.graph_tasks import contract
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import to_ddl, create_empty_df, union_by_name
from tillproof.sources.scratch import materialize, release

SIGNATURE_BITS = 64
WINDOWS_PER_BLOCK = 8
PASSES_PER_BATCH = 10
# Large buckets whose prefixes differ only in this many trailing bits are pooled for comparison.
POOLED_BITS = 3
# Bit offset of the partition id in monotonically_increasing_id.
_PARTITION_SHIFT = 33
# Added to a sketch's angular error so that floating-point rounding never decides a pair.
_ROUNDING_TOLERANCE = 1e-5
_EDGE_ARROW_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})
_EDGE_SCHEMA = {"node": "bigint", "parent": "bigint"}
_SKETCH_COLUMNS = ["group", "vector", "miss"]

# Takes a block's rows and a minimum cosine; returns the matching pairs' row indices and cosines.
_PairSearch = Callable[[pa.Table, float], tuple[np.ndarray, np.ndarray]]


def prefix_bits(group_size: int, window: int) -> int:
    """Return the prefix length in bits that splits a uniform group into buckets that fit a window."""
    return math.ceil(math.log2(max(1, (group_size - 1) / window)))


def passes_needed(
    group_size: int, window: int, min_cosine: float, recall: float
) -> int:
    """Return the number of passes needed to find a pair at ``min_cosine`` with probability ``recall``.

    A pass finds any pair that shares the leading :func:`prefix_bits`, using
    :func:`find_neighbour_edges` for small buckets and :func:`find_large_bucket_edges` otherwise.
    A group that fits in a window needs one pass.
    """
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** prefix_bits(
        group_size, window
    )
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def l2_normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, avoiding overflow and underflow."""
    rows = as_matrix(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def find_neighbour_edges(
    points: DataFrame, min_cosine: float, window: int, passes: int, seed: int
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting verified pairs of ``(node, group, vector)`` rows.

    Each pass compares every vector with the preceding ``window`` vectors in its group, regardless of
    partition boundaries, and shuffles the sketches once. Passes run in batches and materialize their
    edges, so peak shuffle storage does not grow with the number of passes.
    """
    points = points.select("node", "group", "vector")
    batches = batched(range(passes), PASSES_PER_BATCH)
    return union_by_name(
        *(
            _find_edges_in_passes(points, min_cosine, window, batch, seed)
            for batch in batches
        )
    )


def find_large_bucket_edges(
    points: DataFrame,
    roots: DataFrame,
    min_cosine: float,
    window: int,
    prefix_len: int,
    passes: int,
    rows_per_slice: int,
    seed: int,
) -> DataFrame:
    """Return the edges that :func:`find_neighbour_edges` misses in buckets larger than ``window``.

    A bucket (``stretch``) holds the vectors of a group that share the first ``prefix_len`` bits in
    one pass. A hyperplane through a cluster separates many pairs at once, so adjacent large buckets
    are pooled (``crowd``) and compared exhaustively. ``roots`` holds the connected components found
    so far; a pooled bucket that lies within one component is skipped.
    """
    points = points.select("node", "group", "vector")
    edge_dfs = [create_empty_df(points.sparkSession, _EDGE_SCHEMA)]
    prefix = (
        f"shiftrightunsigned(signature, {SIGNATURE_BITS - prefix_len:d})"
        if prefix_len
        else "0"
    )
    for pass_batch in batched(range(passes), PASSES_PER_BATCH):
        bucketed = _compute_signatures(points, pass_batch, seed).selectExpr(
            "node",
            f"xxhash64(pass, group, {prefix}) AS stretch",
            f"xxhash64(pass, group, shiftright({prefix}, {POOLED_BITS:d})) AS crowd",
        )
        large_buckets = (
            bucketed.groupBy("stretch").count().filter(F.col("count") > window + 1)
        )
        large_buckets = materialize(large_buckets.select("stretch"), "crowded")
        if not large_buckets.isEmpty():
            members = assign_components(
                splittable_join(bucketed, large_buckets, "stretch", "left_semi"), roots
            )
            members = materialize(members.drop("stretch"), "crowds")
            edge_dfs.append(
                _find_edges_in_large_buckets(
                    members, points, min_cosine, rows_per_slice
                )
            )
            release(members)
        release(large_buckets)
    return union_by_name(*edge_dfs)


def _find_edges_in_passes(
    points: DataFrame, min_cosine: float, window: int, passes: Sequence[int], seed: int
) -> DataFrame:
    signatures = _compute_signatures(points, passes, seed)
    # Break ties with a per-pass hash so equal signatures get different neighbours in each pass.
    positions = _with_positions(
        signatures, "pass", "group", "signature", "xxhash64(pass, node)", "node"
    )
    block_size = window * WINDOWS_PER_BLOCK
    # Blocks overlap: the last window of each block is repeated at the start of the next.
    block_ids = f"sequence(position div {block_size:d}, (position + {window:d}) div {block_size:d})"
    blocks = _with_sketches(positions, points).selectExpr(
        "*", f"explode({block_ids}) AS block"
    )
    return _find_edges_in_blocks(
        blocks, points, min_cosine, partial(_find_window_pairs, window=window)
    )


def _find_edges_in_large_buckets(
    members: DataFrame, points: DataFrame, min_cosine: float, rows_per_slice: int
) -> DataFrame:
    """Return edges connecting all similar pairs that share a pooled bucket but not a ``component``.

    Every such pair includes a vector outside the bucket's largest component. Slices of those vectors
    (``stray_slices``) are therefore compared with all slices, while slices of the largest component
    need not be compared with each other.
    """
    slice_counts = (
        members.groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.ceil(F.max("count") / rows_per_slice).alias("largest_slices"),
            F.ceil((F.sum("count") - F.max("count")) / rows_per_slice).alias(
                "stray_slices"
            ),
        )
    )
    is_outside_largest = "component <> largest"
    sliced = splittable_join(
        members, slice_counts.filter("stray_slices > 0"), "crowd"
    ).selectExpr(
        *members.columns,
        f"IF({is_outside_largest}, pmod(xxhash64(node), stray_slices),"
        " stray_slices + pmod(xxhash64(node), largest_slices)) AS position",
        f"stray_slices + IF({is_outside_largest}, largest_slices, 0) AS partners",
    )
    tiles = (
        _with_sketches(sliced, points)
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "*", "xxhash64(crowd, sort_array(array(position, partner))) AS block"
        )
        .drop("crowd", "partners", "partner")
    )
    return _find_edges_in_blocks(tiles, points, min_cosine, _find_tile_pairs)


def _compute_signatures(
    points: DataFrame, passes: Sequence[int], seed: int
) -> DataFrame:
    hash_batches = partial(_iter_signature_batches, passes=passes, seed=seed)
    return points.mapInArrow(
        hash_batches, "pass bigint, group bigint, signature bigint, node bigint"
    )


def _with_sketches(positions: DataFrame, points: DataFrame) -> DataFrame:
    """Add the ``node``'s sketch to each row, joining once per node rather than once per row."""
    sketches = points.mapInArrow(
        _iter_sketch_batches,
        "node bigint, group bigint, vector array<tinyint>, miss float",
    )
    return (
        positions.groupBy("node")
        .agg(F.collect_list(F.struct(*positions.drop("node").columns)).alias("places"))
        .join(sketches, "node")
        .selectExpr(*sketches.columns, "inline(places)")
    )


def _find_edges_in_blocks(
    blocks: DataFrame, points: DataFrame, min_cosine: float, find_pairs: _PairSearch
) -> DataFrame:
    """Return edges from running ``find_pairs`` on each ``block``'s rows, sorted by ``position``."""
    screened = blocks.groupBy("block").applyInArrow(
        lambda block: _screen_candidates(block, min_cosine, find_pairs),
        to_ddl(_EDGE_SCHEMA | dict(blocks.drop(*_SKETCH_COLUMNS).dtypes)),
    )
    screened = materialize(screened, "screened")
    borderline = screened.filter("parent IS NULL").drop("parent").join(points, "node")
    verified_edges = borderline.groupBy("block").applyInArrow(
        lambda block: _verify_candidates(block, min_cosine, find_pairs),
        to_ddl(_EDGE_SCHEMA),
    )
    sketch_edges = screened.filter("parent IS NOT NULL").select("node", "parent")
    return materialize(
        union_by_name(sketch_edges, verified_edges), "links", replacing=screened
    )


def _with_positions(rows: DataFrame, *sort_exprs: str) -> DataFrame:
    """Return each ``node`` with its global sort ``position``, avoiding a single-partition sort."""
    ordered = rows.orderBy(*map(F.expr, sort_exprs))
    row_ids = materialize(
        ordered.selectExpr("node", "monotonically_increasing_id() AS n"), "order"
    )
    partition_id = F.shiftright("n", _PARTITION_SHIFT).cast("int")
    sizes = dict(row_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = F.lit(np.fromiter(offsets, np.int64))[partition_id]
    return row_ids.select(
        "node", (offset + F.col("n") % (1 << _PARTITION_SHIFT)).alias("position")
    )


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], passes: Sequence[int], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, rows in group_by_vector_length(batch).items():
            unit_vectors = l2_normalise_rows(rows["vector"])
            for pass_id in passes:
                hyperplanes = np.random.default_rng([seed, pass_id]).normal(
                    size=(dim, SIGNATURE_BITS)
                )
                signatures = (
                    np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
                    .view(">i8")
                    .ravel()
                )
                yield pa.record_batch(
                    {
                        "pass": np.full(len(rows), pass_id),
                        "group": rows["group"],
                        "signature": signatures.astype(np.int64),
                        "node": rows["node"],
                    }
                )


def _iter_sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, rows in group_by_vector_length(batch).items():
            unit_vectors = l2_normalise_rows(rows["vector"])
            quantised = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            vectors = pa.ListArray.from_arrays(
                dim * np.arange(len(rows) + 1), quantised.ravel()
            )
            chord_lengths = np.linalg.norm(
                unit_vectors - l2_normalise_rows(vectors), axis=1
            )
            angular_errors = (
                2 * np.arcsin(chord_lengths / 2) + _ROUNDING_TOLERANCE
            ).astype(np.float32)
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "group": rows["group"],
                    "vector": vectors,
                    "miss": angular_errors,
                }
            )


def _screen_candidates(
    block: pa.Table, min_cosine: float, find_pairs: _PairSearch
) -> pa.Table:
    """Return the edges confirmed by a block's sketches, plus borderline rows with a null ``parent``.

    Pairs already connected by confirmed edges need no further verification.
    """
    max_angle, tables = math.acos(min_cosine), []
    for rows in group_by_vector_length(block.sort_by("position")).values():
        angular_errors = rows["miss"].to_numpy().astype(np.float64)
        search_angle = min(max_angle + 2 * angular_errors.max(), math.pi)
        pairs, cosines = find_pairs(rows, math.cos(search_angle))
        angles = np.arccos(cosines.clip(-1, 1))
        error_bounds = angular_errors[pairs].sum(axis=0)
        roots = _find_component_roots(
            len(rows), pairs[:, angles + error_bounds <= max_angle]
        )
        is_borderline = (angles - error_bounds <= max_angle) & np.not_equal(
            *roots[pairs]
        )
        borderline = rows.drop_columns(_SKETCH_COLUMNS).take(
            np.unique(pairs[:, is_borderline])
        )
        tables += [_build_edge_table(rows, roots), borderline]
    return pa.concat_tables(tables, promote_options="default")


def _verify_candidates(
    block: pa.Table, min_cosine: float, find_pairs: _PairSearch
) -> pa.Table:
    edge_tables = []
    for rows in group_by_vector_length(block.sort_by("position")).values():
        pairs, _ = find_pairs(rows, min_cosine)
        edge_tables.append(
            _build_edge_table(rows, _find_component_roots(len(rows), pairs))
        )
    return pa.concat_tables(edge_tables)


def _find_window_pairs(
    rows: pa.Table, min_cosine: float, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cosines of pairs within a window that meet ``min_cosine``."""
    unit_vectors = l2_normalise_rows(rows["vector"])
    groups = rows["group"].to_numpy()
    pairs, cosines = [], []
    for start in range(0, len(rows), window):
        lookback_start = max(0, start - window)
        tile = (
            unit_vectors[start : start + window]
            @ unit_vectors[lookback_start : start + window].T
        )
        tile_indices = np.nonzero(tile >= min_cosine)
        later, earlier = row_indices = tile_indices + np.array(
            [[start], [lookback_start]]
        )
        is_pair = (earlier < later) & (later - earlier <= window)
        is_pair &= groups[later] == groups[earlier]
        pairs.append(row_indices[:, is_pair])
        cosines.append(tile[tile_indices][is_pair])
    return np.hstack(pairs), np.concatenate(cosines)


def _find_tile_pairs(
    rows: pa.Table, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cosines of cross-component pairs that meet ``min_cosine``.

    A tile compares two slices, identified by ``position``, or one slice with itself.
    """
    unit_vectors = l2_normalise_rows(rows["vector"])
    slice_ids = rows["position"].to_numpy()
    components = rows["component"].to_numpy()
    second_start = np.searchsorted(slice_ids, slice_ids[-1])
    first_slice = slice(second_start or None)
    tile = unit_vectors[second_start:] @ unit_vectors[first_slice].T
    is_pair = (tile >= min_cosine) & (
        components[second_start:, None] != components[first_slice]
    )
    tile_indices = np.nonzero(is_pair if second_start else np.tril(is_pair))
    return tile_indices + np.array([[second_start], [0]]), tile[tile_indices]


def _find_component_roots(num_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Map each row index to the smallest index in its connected component."""
    roots = np.arange(num_rows)
    for star_edges in contract(
        [pa.record_batch(list(pairs), schema=_EDGE_ARROW_SCHEMA)]
    ):
        roots[star_edges["node"].to_numpy()] = star_edges["parent"].to_numpy()
    return roots


def _build_edge_table(rows: pa.Table, roots: np.ndarray) -> pa.Table:
    nodes = rows["node"].to_numpy()
    return pa.table([nodes, nodes[roots]], schema=_EDGE_ARROW_SCHEMA).filter(
        nodes != nodes[roots]
    )
