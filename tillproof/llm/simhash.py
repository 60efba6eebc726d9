"""Near-duplicate document detection using SimHash fingerprints bucketed by Golay-code keys.

Only distinct fingerprints are compared, so exact duplicates add no comparison cost. Each task merges
its verified pairs into connected components and emits one edge per fingerprint, not one per pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillproof.llm.columns import temp_column_name
from tillproof.llm.components import assign_components, with_component_id
from tillproof.llm.golay import GUARANTEED_DISTANCE, fuzzy_keys
from tillproof.operators.graph_tasks import contract
from tillproof.operators.graphs import find_component_roots
from tillproof.operators.joins import count_copies, splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.scratch import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
# Up to this size, pairwise comparison within a bucket is cheaper than shuffling finer-grained keys.
MAX_BUCKET_SIZE = 16_384
_BLOCK_BITS = 5
_EDGE_ARROW_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by
    frequency. A text with too few words forms a single shingle; a null or blank text yields zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints match when their Hamming distance is at most ``max_distance``, and no match is
    missed. ``component_id`` is the smallest id in the row's connected component, including its own.
    Null and blank texts have fingerprint zero and match like any other. Matching uses only the
    text, so duplicate rows and ids each get a result. A group whose ids are all null has a null
    ``component_id``. An empty table yields no rows.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("node")
    )
    grouped = with_component_id(_assign_duplicate_groups(fingerprints, max_distance))
    return grouped.select("id", "node", "component_id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the whole row.
    """
    key_col = temp_column_name("row")
    row_key = F.struct(
        F.isnull(id_col).alias("is_unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
    )
    keyed = docs.withColumn(key_col, row_key)
    fingerprints = keyed.select(
        key_col, fingerprint(text_col, shingle_words).alias("node")
    )
    members = count_copies(
        _assign_duplicate_groups(fingerprints, max_distance).select(
            "component", key_col
        )
    )
    min_keys = members.groupBy("component").agg(
        F.min(F.struct(key_col, "copies")).alias("first")
    )
    keys_to_keep = materialize(min_keys.select("first.*"), "chosen")
    unique_rows = splittable_join(
        keyed, keys_to_keep.filter("copies = 1").select(key_col), key_col, "left_semi"
    )
    duplicate_rows = splittable_join(
        keyed, keys_to_keep.filter("copies > 1").select(key_col), key_col, "left_semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([key_col])).drop(key_col)


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(node, parent)`` edges giving the exact connected components of matching fingerprints.

    The ``node`` fingerprints are self-joined on their fuzzy keys by sorting, then verified by Hamming
    distance. A hot key shared by more than ``max_bucket_size`` fingerprints, as in a large group of
    near-duplicates, is replaced by finer-grained keys. These also miss no matches, and keep the cost
    proportional to the group size.
    """
    if not 0 <= max_distance <= GUARANTEED_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {GUARANTEED_DISTANCE} bits"
        )
    nodes = materialize(fingerprints.select("node").distinct(), "fingerprints")
    # Each fingerprint expands to many keys, so sizing partitions by the input would give far too few.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = nodes.repartition(num_partitions, "node").mapInArrow(
        _with_fuzzy_keys, "bucket bigint, node bigint"
    )
    large_buckets = materialize(
        keyed.groupBy("bucket").count().filter(F.col("count") > max_bucket_size),
        "crowded",
    )
    large_bucket_nodes = (
        splittable_join(keyed, large_buckets, "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    small_bucket_rows = splittable_join(keyed, large_buckets, "bucket", "left_anti")
    buckets = union_by_name(
        small_bucket_rows, _with_fine_grained_keys(large_bucket_nodes)
    )
    ordered = buckets.repartition("bucket").sortWithinPartitions("bucket")
    verify = partial(_find_verified_edges, max_distance=max_distance)
    return ordered.mapInArrow(verify, "node bigint, parent bigint")


def _with_fine_grained_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate bucket keys by masking out each combination of three bit blocks.

    Three differing bits span at most three blocks, so matching fingerprints always share a key. Each
    fingerprint gets 286 keys, and fingerprints that share a key differ in at most 15 bits.
    """
    blocks = [(1 << _BLOCK_BITS) - 1 << offset for offset in range(0, 64, _BLOCK_BITS)]
    masks = [
        ~sum(masked_blocks) % 2**64
        for masked_blocks in combinations(blocks, GUARANTEED_DISTANCE)
    ]
    mask = F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    masked = fingerprints.withColumn("mask", mask)
    return masked.selectExpr("xxhash64(mask, node & mask) AS bucket", "node")


def _assign_duplicate_groups(df: DataFrame, max_distance: int) -> DataFrame:
    df = materialize(df, "fingerprints")
    return assign_components(
        df, find_component_roots(find_fingerprint_edges(df, max_distance))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _with_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        node_indices, keys = fuzzy_keys(nodes)
        yield pa.record_batch({"key": keys, "node": nodes[node_indices]})


def _find_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    return contract(_find_close_pairs(batches, max_distance))


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs within ``max_distance`` bits in each bucket. The input must be sorted by bucket.

    Buckets are reordered by descending size, so those larger than a given lag form a contiguous
    prefix, which is compared with itself shifted by that lag. Any close pair found across two buckets
    is also a valid match. Pairs that already share a component label are skipped.
    """
    for buckets, nodes in _iter_complete_buckets(batches):
        _, bucket_sizes = np.unique(buckets, return_counts=True)
        bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
        nodes = nodes[np.argsort(-bucket_sizes, kind="stable")]
        bits = nodes.view(np.uint64)
        labels = np.arange(len(nodes), dtype=np.int32)
        prefix_lengths = len(nodes) - np.cumsum(np.bincount(bucket_sizes))[1:-1]
        for lag, end in enumerate(prefix_lengths.tolist(), start=1):
            is_close = (
                np.bitwise_count(bits[: end - lag] ^ bits[lag:end]) <= max_distance
            )
            if len(
                indices := np.flatnonzero(
                    is_close & (labels[: end - lag] != labels[lag:end])
                )
            ):
                left = labels[indices]
                right = labels[indices + lag]
                labels[np.maximum(left, right)] = np.minimum(left, right)
                labels = labels.take(labels)
                yield pa.record_batch(
                    [nodes[indices], nodes[indices + lag]], schema=_EDGE_ARROW_SCHEMA
                )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted bucket keys and their fingerprints in chunks that never split a bucket."""
    buckets = nodes = np.empty(0, np.int64)
    for batch in filter(len, batches):
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        nodes = np.concatenate([nodes, batch["node"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield buckets[:last_bucket_start], nodes[:last_bucket_start]
        buckets = buckets[last_bucket_start:]
        nodes = nodes[last_bucket_start:]
    yield buckets, nodes
