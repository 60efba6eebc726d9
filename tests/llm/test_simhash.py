"""Tests for SimHash fingerprints, fuzzy keys and near-duplicate groups against an all-pairs reference."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    write_data_dir,
    generate_prose,
    min_reachable_ids,
    table,
    with_clashing_columns,
)
from tillproof.llm import golay, queries, simhash
from tillproof.operators.graphs import find_component_roots

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    ids: list[int], fingerprints: np.ndarray, max_distance: int = 3
) -> list[int]:
    unsigned = fingerprints.view(np.uint64)
    neighbors = [
        np.flatnonzero(np.bitwise_count(unsigned ^ value) <= max_distance)
        for value in unsigned
    ]
    return min_reachable_ids(ids, neighbors)


def make_bit_mask(bits) -> int:
    return sum(1 << bit for bit in bits)


def test_golay_code_is_perfect():
    words = np.arange(1 << golay.WORD_BITS, dtype=np.int32)
    weight_counts = np.bincount(np.bitwise_count(words[golay.syndrome(words) == 0]))
    expected = {0: 1, 7: 253, 8: 506, 11: 1288, 12: 1288, 15: 506, 16: 253, 23: 1}
    assert {
        weight: count for weight, count in enumerate(weight_counts) if count
    } == expected
    assert set((golay.nearby_keys(words[::97]) >= 0).sum(axis=1)) == {1, 6}


@pytest.mark.parametrize("seed", range(8))
def test_every_fingerprint_within_three_bits_shares_a_key(seed):
    base = random.Random(seed).getrandbits(64) if seed else 0
    error_masks = [
        make_bit_mask(bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    row_indices, keys = golay.fuzzy_keys(
        np.array([base ^ mask for mask in error_masks], np.uint64).view(np.int64)
    )
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        error_masks
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    _, keys = golay.fuzzy_keys(
        np.frombuffer(random.Random(0).randbytes(8 * 20_000), np.int64)
    )
    assert len(keys) - len(np.unique(keys)) < 50


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference(spark, size):
    texts = [
        None,
        "",
        " \x0b\r",
        "one",
        "Two  WORDS",
        "a b c a b c a",
        "É é\xa0x \x1c y z",
    ]
    texts += ["two shingles can tie", generate_prose(0, words=70_000)]
    df = table(spark, "text string", zip(texts)).coalesce(1)
    for text, fingerprint in df.select(
        "text", simhash.fingerprint("text", size)
    ).collect():
        assert fingerprint % 2**64 == reference_fingerprint(text, size)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(3, 2048), (3, 16), (3, 1), (1, 2048)]
)
def test_components_match_reference_for_chains_and_skewed_buckets(
    spark, scattered, max_distance, crowd
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64)]
    for _ in range(150):
        values.append(
            values[-1]
            ^ make_bit_mask(rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4])))
        )
    values += [
        values[0] ^ make_bit_mask(rng.sample(range(40, 64), 5)) for _ in range(300)
    ]
    nodes = np.unique(np.array(values, np.uint64).view(np.int64))
    fingerprints = table(spark, "node bigint", zip(nodes))
    edges = simhash.find_fingerprint_edges(fingerprints, max_distance, crowd)
    roots = dict(find_component_roots(edges).collect())
    ids = nodes.tolist()
    assert [roots.get(node, node) for node in ids] == reference_groups(
        ids, nodes, max_distance
    )


def test_components_match_reference_when_buckets_span_arrow_batches(spark):
    rng = np.random.default_rng(0)
    bit_weights = 14 * rng.normal(size=64) + 5 * rng.normal(size=(600, 64))
    nodes = np.unique(np.packbits(bit_weights > 0, axis=1).view(np.int64))
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, "7")
    try:
        edges = simhash.find_fingerprint_edges(table(spark, "node bigint", zip(nodes)))
        roots = dict(find_component_roots(edges).collect())
        ids = nodes.tolist()
    finally:
        spark.conf.unset(batch_size_key)
    assert 0 < len(roots) < len(ids) - 1
    assert [roots.get(node, node) for node in ids] == reference_groups(ids, nodes)


def test_sample_documents_match_all_pairs_reference(spark, medium_data, tmp_path):
    sample_df = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "text"
    )
    sample_df = sample_df.union(
        sample_df.selectExpr("-1 - doc_id", "text || ' with a short postscript'")
    )
    data_dir = write_data_dir(tmp_path, documents=sample_df)
    docs = sample_df.collect()
    ids = [d.doc_id for d in docs]
    fingerprints = [reference_fingerprint(d.text) for d in docs]
    groups = reference_groups(ids, np.array(fingerprints, np.uint64))
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), groups)
    assert to_multiset(
        queries.near_duplicate_documents(spark, data_dir)
    ) == to_multiset(expected)
    assert len(set(groups)) < len(set(fingerprints))


def test_all_edge_case_documents_are_grouped(odd_documents):
    groups = simhash.find_near_duplicate_groups(with_clashing_columns(odd_documents))
    blank_text_rows = [(3, 3), (4, 3), (5, 3), (None, 3)]
    expected = [(1, 1), (1, 1), (2, 2), (2, 2), (6, 6), (None, None), *blank_text_rows]
    assert to_multiset(groups.drop("fingerprint")) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_documents, scattered):
    near_duplicate = odd_documents.filter("doc_id = 6").withColumns(
        {"doc_id": F.lit(7), "text": F.concat(F.upper("text"), F.lit(" the end"))}
    )
    exact_duplicates = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, generate_prose("copied")) for n in range(100, 400)],
    )
    docs = with_clashing_columns(
        odd_documents.union(near_duplicate).union(exact_duplicates)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([1, 2, 2, 3, 6, None, 100])
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(table(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )


def test_rejects_out_of_range_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        simhash.find_fingerprint_edges(table(spark, "node bigint", []), max_distance=4)
