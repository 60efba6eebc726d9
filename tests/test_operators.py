"""Tests for the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from tests.datasets import values
from tillproof.operators import graph_tasks, graphs, sequences
from tillproof.operators.hot_keys import HotKeys
from tillproof.operators.joins import splittable_join
from tillproof.operators.key_ranges import filter_by_key_ranges
from tillproof.operators.layouts import (
    MissingColumnsError,
    conform_to_schema,
    require_columns,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, l string"
    )
    right = spark.createDataFrame(
        [(1, "x"), (1, "x"), (3, "y"), (None, "z")], "k int, r string"
    )
    expected = values(left.join(right, "k", how))
    assert values(splittable_join(left, right, "k", how)) == expected
    if how == "left":
        assert values(HotKeys(right, "k").left_join(left, right)) == expected
    null_safe = left.join(right, left.k.eqNullSafe(right.k), how).drop(right.k)
    assert values(splittable_join(left, right, "k", how, match_nulls=True)) == values(
        null_safe
    )


def test_aggregates_only_hot_keys_and_joins_all_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k int")
    right = spark.createDataFrame(
        [(1, "a"), (None, "b")] * 6 + [(2, "c")] * 2, "k int, r string"
    )
    hot_keys = HotKeys(right, "k", min_rows=5)
    assert values(hot_keys.weigh(right)) == [
        (None, "b", 6),
        (1, "a", 6),
        (2, "c", 1),
        (2, "c", 1),
    ]
    assert values(hot_keys.left_join(left, right)) == values(
        left.join(right, "k", "left")
    )


@pytest.mark.parametrize("key", ["id", "concat('TX', lpad(id + 500000, 9, '0'))"])
def test_key_range_filter_keeps_keys_and_skips_gaps(spark, key):
    history = spark.range(-500_000, 500_000).selectExpr("id", f"{key} AS k")
    late_and_recent = history.filter("id IN (-400001, 77) OR id > 499000")
    filtered = filter_by_key_ranges(history, late_and_recent, "k")
    assert late_and_recent.exceptAll(filtered).isEmpty() and filtered.count() == 1001
    assert filter_by_key_ranges(history, history, "k").count() == history.count()
    assert filter_by_key_ranges(
        history, history.selectExpr("IF(false, k, NULL) AS k"), "k"
    ).isEmpty()


def test_skew_join_optimization_applies_where_plain_join_prevents_it(like_a_cluster):
    skewed_df = like_a_cluster.range(90_000, numPartitions=8).selectExpr(
        "IF(pmod(id, 3) = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    lookup = skewed_df.groupBy("k").count()

    def uses_skew_join(joined) -> bool:
        result = joined.selectExpr("count(DISTINCT k)", "max(payload)", "max(count)")
        result.collect()
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(splittable_join(skewed_df, lookup, "k", "left"))
    assert uses_skew_join(HotKeys(skewed_df, "k").left_join(lookup, skewed_df))
    assert not uses_skew_join(skewed_df.join(lookup, "k", "left"))


def test_conform_to_schema_fills_missing_columns_and_preserves_nulls(spark):
    df = spark.sql("SELECT 'extra' AS z, NULL AS a")
    assert values(
        conform_to_schema(df, {"a": "int", "b": "int"}, {"a": 0, "b": 0})
    ) == [(None, 0)]
    with pytest.raises(MissingColumnsError, match="feed lacks required columns: b, c"):
        require_columns(df, ["c", "a", "b"], "feed")


def test_running_total_across_ranges(like_a_cluster):
    rng = random.Random(1)
    rows = [(rng.randrange(-(2**62), 2**62), rng.randrange(100)) for _ in range(500)]
    df = like_a_cluster.createDataFrame(rows, "id bigint, amount bigint")
    running_totals = list(accumulate(amount for _, amount in sorted(rows)))
    assert values(sequences.with_running_total(df, "id", "amount")) == [
        (*row, running_totals[-1], total)
        for row, total in zip(sorted(rows), running_totals)
    ]


def test_as_of_join_matches_across_hour_boundaries(like_a_cluster):
    rng = random.Random(2)

    def make_row(row_id: int) -> tuple:
        ts = datetime(2025, 1, 1) + timedelta(minutes=20 * rng.randrange(150))
        return row_id, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([ts] * 9 + [None])

    probes = [make_row(n) for n in range(200)]
    events = [make_row(n) for n in range(120)]

    def find_latest_event(key, probe_ts):
        if key is None or probe_ts is None:
            return None
        candidates = [
            (probe_ts - ts, n)
            for n, k, ts in events
            if k == key and ts and ts <= probe_ts
        ]
        return min(candidates)[1] if candidates else None

    dfs = (
        like_a_cluster.createDataFrame(rows, "n int, k int, moment timestamp_ntz")
        for rows in (probes, events)
    )
    matched = sequences.as_of_join(*dfs, "k", "moment", "found")
    assert values(matched, "n", "found.n") == [
        (n, find_latest_event(key, ts)) for n, key, ts in probes
    ]


def test_connected_components_of_long_chain_and_large_group(
    like_a_cluster, monkeypatch
):
    monkeypatch.setattr(graph_tasks, "EDGES_AT_ONCE", 1)
    nodes = random.Random(3).sample(range(-5000, 5000), 700)
    chain, clique, (singleton, ungrouped) = nodes[:300], nodes[300:698], nodes[698:]
    rows = [
        (node, f"link-{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "crowd") for node in clique * 2]
    rows += [
        (singleton, "own"),
        (singleton, "own"),
        (singleton, None),
        (ungrouped, None),
        (None, "crowd"),
    ]
    memberships = like_a_cluster.createDataFrame(rows, "n int, g string")
    components = graphs.connected_components(memberships, "n", "g")
    assert Counter(values(components)) == Counter(
        (node, min(component), len(component))
        for component in (chain, clique)
        for node in component
    )


@pytest.mark.parametrize("session", ["spark", "like_a_cluster"])
def test_nearest_seeds_match_breadth_first_search(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    rows = [(f"n{rng.randrange(90)}", rng.randrange(70)) for _ in range(170)]
    rows += [("apart", -1), ("beside", -1), ("unreached", -2), ("unreached too", -2)]
    seeds = ["n1", "n2", "n30", "apart", "unknown"]
    expected = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = [
            (neighbour, (frontier[node][0] + 1, frontier[node][1]))
            for node, group in rows
            for neighbour, neighbour_group in rows
            if node in frontier
            and group == neighbour_group
            and neighbour not in expected
        ]
        frontier = dict(sorted(candidates, reverse=True))
        expected = expected | frontier
    result = graphs.find_nearest_seeds(
        spark.createDataFrame([*rows, ("n1", None), ("far", None)], "n string, g int"),
        spark.createDataFrame([(seed,) for seed in [*seeds, "n1", None]], "n string"),
        "n",
        "g",
    )
    assert values(result) == sorted((node, *label) for node, label in expected.items())


@pytest.mark.parametrize("session", ["spark", "like_a_cluster"])
def test_long_chain_does_not_need_one_iteration_per_hop(request, session):
    spark = request.getfixturevalue(session)
    chain = spark.range(5000).selectExpr("id", "explode(array(id, id + 1)) AS link")
    result = graphs.find_nearest_seeds(chain, spark.range(1), "id", "link")
    assert values(result, "id", "hops", "seed") == [(i, i, 0) for i in range(5000)]
