"""Executor-side steps of the graph algorithms, each processing a bounded number of edges."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

EDGES_AT_ONCE = 2_000_000
BATCHES_PER_CHUNK = 25


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract ``(node, parent)`` edges, preserving connectivity without increasing their count."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= EDGES_AT_ONCE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def relax(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``(node, hops, seed)`` routes in these memberships that improve on known routes.

    Each ``(node, link)`` row includes the node's known ``route`` and the group's best ``entry``.
    """
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        node_type = chunk[0]["node"].type
        schema = pa.schema({"node": node_type, "hops": pa.int32(), "seed": node_type})
        members = (member for batch in chunk for member in batch.to_pylist())
        yield pa.RecordBatch.from_pylist(list(_find_shorter_paths(members)), schema)


def _find_shorter_paths(members: Iterator[dict]) -> Iterator[dict]:
    links_by_node = defaultdict(list)
    nodes_by_link = defaultdict(list)
    best_routes = {}
    queue = set()
    for member in members:
        links_by_node[member["node"]].append(member["link"])
        nodes_by_link[member["link"]].append(member["node"])
        if route := member["route"]:
            best_routes[member["node"]] = route["hops"], route["seed"]
        if entry := member["entry"]:
            queue.add((entry["hops"] + 1, entry["seed"], member["link"]))
    # Groups are visited in (hops, seed) order, so the first visit to a group or node is optimal.
    queue = sorted(queue)
    while queue:
        hops, seed, link = heapq.heappop(queue)
        for node in nodes_by_link.pop(link, ()):
            if node not in best_routes or (hops, seed) < best_routes[node]:
                best_routes[node] = hops, seed
                yield {"node": node, "hops": hops, "seed": seed}
                for next_link in links_by_node[node]:
                    heapq.heappush(queue, (hops + 1, seed, next_link))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    left, right = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low, high = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )
