"""URL allowlist and blocklist matching using a trie of host labels and path segments.

Lookup cost depends on the number of URL components, not on the size of the lists. The trie is
broadcast to avoid shuffling the pages.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillproof.llm.columns import temp_column_name
from tillproof.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Each node uses about 300 bytes per Python worker.
MAX_TRIE_NODES = 1_000_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _ENDINGS, _ENDING_LENGTHS = range(3)

Match = tuple[int, int, str, str]
"""A ``(host length, path length, verdict, rule)`` tuple. The greatest tuple takes precedence."""

_MATCH_TYPE = pa.struct(
    {
        "host": pa.int32(),
        "path": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    allowlist: Iterable[str],
    blocklist: Iterable[str],
    url: str = "url",
    default: str = ALLOW,
    max_trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    An entry such as ``example.org/en/1`` matches that host and its subdomains when the path starts
    with ``/en/1``; an entry without a slash matches every path. The longest match takes precedence,
    first by host labels, then by path. An entry on both lists is treated as blocked.

    If nothing matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are
    null or lack ``://``, whose host and path are empty. Rows are classified independently, so
    duplicates are preserved and empty input produces empty output.

    Each broadcast is limited to roughly ``max_trie_nodes`` nodes. Longer lists are split into
    multiple tries, which are applied sequentially.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    best_match_col = temp_column_name("match")
    url_expr = F.col(url)
    df = pages.withColumns(
        {
            "host": extract_host(url_expr),
            "path": extract_path(url_expr),
            best_match_col: F.lit(None),
        }
    )
    for index, trie in enumerate(build_tries(allowlist, blocklist, max_trie_nodes)):
        df = materialize(df, "urls") if index else df
        match = _build_match_column(pages.sparkSession.sparkContext.broadcast(trie))
        df = df.withColumn(best_match_col, F.greatest(best_match_col, match))
    verdict = F.coalesce(F.col(best_match_col)["verdict"], F.lit(default))
    return df.withColumns(
        {"rule": F.col(best_match_col)["rule"], "verdict": verdict}
    ).drop(best_match_col)


def build_tries(
    allowlist: Iterable[str], blocklist: Iterable[str], max_nodes: int = MAX_TRIE_NODES
) -> Iterator[dict]:
    """Yield tries as nested dicts keyed by reversed host labels, then by complete path segments.

    The text after an entry's last slash may be only a prefix of a segment, so each node stores
    these prefixes separately, along with their lengths.
    """
    root, num_nodes = {}, 0
    entries = chain(
        ((entry, ALLOW) for entry in allowlist), ((entry, BLOCK) for entry in blocklist)
    )
    for entry, verdict in entries:
        host, slash, rest = entry.partition("/")
        if not host:
            raise ValueError(f"the entry {entry!r} names no host")
        if num_nodes >= max_nodes:
            yield root
            root, num_nodes = {}, 0
        host = host.translate(_LOWER_CASE)
        path = slash + rest
        *segments, segment_prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments):
            num_nodes += key not in node
            node = node.setdefault(key, {})
        node.setdefault(_ENDINGS, {})[segment_prefix] = (
            len(host),
            len(path),
            verdict,
            host + path,
        )
        node.setdefault(_ENDING_LENGTHS, set()).add(len(segment_prefix))
        num_nodes += 2
    yield root


def find_longest_match(trie: dict, host: str, path: str) -> Match | None:
    """Return the matching entry with the most host labels, breaking ties by longest path."""
    segments = path.split("/")
    for host_node in reversed(list(_walk_trie(trie, reversed(host.split("."))))):
        path_nodes = _walk_trie(host_node.get(_PATHS, {}), segments)
        for path_node, segment in reversed(list(zip(path_nodes, segments))):
            for length in sorted(path_node.get(_ENDING_LENGTHS, ()), reverse=True):
                if match := path_node[_ENDINGS].get(segment[:length]):
                    return match
    return None


def _build_match_column(broadcast_trie: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def match_url(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie = broadcast_trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [find_longest_match(trie, host, path) for host, path in urls], _MATCH_TYPE
        )

    return match_url("host", "path")


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
