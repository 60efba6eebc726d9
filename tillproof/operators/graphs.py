"""Graph algorithms over memberships: nodes are neighbours when they share a group.

Groups are never expanded into pairwise edges, so a group of any size costs one row per member.
Each iteration is written to shared storage, which truncates lineage and survives executor loss.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillproof.functions.measures import named_exprs
from tillproof.operators import graph_tasks
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import to_ddl, union_by_name
from tillproof.sources.scratch import materialize

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one edge from each node to the root of its component.

    Nodes are integers; the root is the smallest in a component and has no outgoing edge. The
    algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014), so a chain of length n converges in O(log n) iterations.
    Each task also contracts its own partition's edges, which avoids most of those iterations.
    """
    edges_df = _contract_edges(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _contract_edges(
            _small_star(_large_star(edges_df)), replacing=edges_df
        )
    return edges_df


def connected_components(
    memberships_df: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Return ``node_col``, ``component`` and ``component_size`` for each node with a neighbour.

    Nodes are integers, and a component is identified by its smallest node.
    """
    members_df = memberships_df.selectExpr(
        f"CAST({node_col} AS bigint) AS node", f"{group_col} AS link"
    )
    edges_df = find_component_roots(
        _filter_shared_groups(members_df).selectExpr("node", "smallest AS parent")
    )
    sizes_df = edges_df.groupBy("parent").agg(
        *named_exprs(component_size="count(*) + 1")
    )
    return union_by_name(
        splittable_join(edges_df, sizes_df, "parent"),
        sizes_df.selectExpr("*", "parent AS node"),
    ).selectExpr(f"node AS {node_col}", "parent AS component", "component_size")


def find_nearest_seeds(
    memberships_df: DataFrame, seeds_df: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Return ``node_col``, ``hops`` and ``seed`` for each seed and each node reachable from one.

    ``seed`` is the nearest seed, with ties going to the smallest. Each iteration finds the best
    route to any member of each group, then each task extends the routes within its partition.
    Range partitioning co-locates groups with similar names, so a chain can advance many hops per
    iteration, and always advances at least one.
    """
    routes_df = (
        seeds_df.selectExpr(f"{node_col} AS node", "0 AS hops", f"{node_col} AS seed")
        .dropna()
        .distinct()
    )
    members_df = memberships_df.selectExpr(
        f"{node_col} AS node", f"{group_col} AS link"
    ).distinct()
    members_df = materialize(
        _filter_shared_groups(members_df).select("node", "link"), "members"
    )
    schema = to_ddl(dict(routes_df.dtypes))
    while True:
        known_routes_df = routes_df.selectExpr("node", "struct(hops, seed) AS route")
        member_routes_df = splittable_join(members_df, known_routes_df, "node", "left")
        entries_df = member_routes_df.groupBy("link").agg(
            *named_exprs(entry="min(route)")
        )
        candidates_df = splittable_join(
            member_routes_df, entries_df, "link"
        ).repartitionByRange("link", "node")
        improved_df = candidates_df.sortWithinPartitions("link").mapInArrow(
            graph_tasks.relax, schema
        )
        best_routes_df = (
            union_by_name(
                routes_df.drop("is_new"), improved_df.selectExpr("*", "true AS is_new")
            )
            .groupBy("node")
            .agg(*named_exprs(best="min(struct(hops, seed, is_new))"))
        )
        routes_df = materialize(
            best_routes_df.select("node", "best.*"), "routes", replacing=routes_df
        )
        if routes_df.filter("is_new").isEmpty():
            return routes_df.selectExpr(f"node AS {node_col}", "hops", "seed")


def _filter_shared_groups(members_df: DataFrame) -> DataFrame:
    """Keep memberships of groups with two or more nodes, adding each group's ``smallest`` node."""
    members_df = members_df.dropna()
    bounds_df = members_df.groupBy("link").agg(
        *named_exprs(smallest="min(node)", greatest="max(node)")
    )
    return splittable_join(members_df, bounds_df.filter("smallest < greatest"), "link")


def _contract_edges(
    edges_df: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Contract each partition's edges to point from larger to smaller nodes, and materialize them."""
    rebalanced_df = edges_df.filter("node <> parent").hint("rebalance", "parent")
    stars_df = rebalanced_df.mapInArrow(
        graph_tasks.contract, "node bigint, parent bigint"
    )
    return materialize(stars_df, "components", replacing)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents_df = (
        edges_df.groupBy("node")
        .agg(*named_exprs(above="min(parent)"))
        .toDF("parent", "above")
    )
    joined_df = splittable_join(edges_df, grandparents_df, "parent", "left")
    return joined_df.selectExpr("node", "coalesce(above, parent) AS parent").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and link its other parents to that one."""
    min_parents_df = edges_df.groupBy("node").agg(*named_exprs(smallest="min(parent)"))
    return splittable_join(edges_df, min_parents_df, "node").selectExpr(
        "CASE WHEN parent = smallest THEN node ELSE parent END AS node",
        "smallest AS parent",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *named_exprs(edges="count(*)", has_parent="bool_or(has_parent)")
    )
    return degrees_df.filter("has_parent AND edges > 1").isEmpty()
