"""Apply BPE merges within words, lowest-rank pair first, with ties going to the leftmost pair.

A short word is stored as a row of token ids, with a parallel row holding the rank of the pair that
starts at each token. Each step merges the lowest-rank pair and updates the ranks on either side.
Steps are vectorised over all words with the same token count, as rows of one contiguous array.
"""

import heapq
from collections.abc import Sequence

import numpy as np

SHORT_WORD_PARTS = 128
_TOMBSTONE = -1


class MergeTable:
    """Lookup table of BPE merges, built from ``(left, right, result)`` ids in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.no_merge = len(merges)
        self.results = np.array([result for _, _, result in merges], np.int32)
        self.by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        sentinel = np.iinfo(np.int64).max, self.no_merge
        self._pairs, self._ranks = np.array(
            [*sorted(self.by_pair.items()), sentinel]
        ).T.copy()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``no_merge`` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], self.no_merge
        )


def merge_words(
    symbols: np.ndarray,
    lengths: np.ndarray,
    table: MergeTable,
    scan_limit: int = SHORT_WORD_PARTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to the concatenated ids of non-empty words; return word offsets and merged ids.

    Scanning is quadratic in word length, so words with more than ``scan_limit`` symbols use a heap
    to find the same merges.
    """
    starts = np.cumsum(lengths) - lengths
    merged = np.full(len(symbols), _TOMBSTONE, np.int32)
    for start, length in zip(
        starts[lengths > scan_limit], lengths[lengths > scan_limit]
    ):
        word = slice(start, start + length)
        merged[word] = _merge_by_heap(symbols[word].tolist(), table)

    max_width = min(lengths.max(initial=0), scan_limit)
    offsets, (tokens, ranks) = starts[:0], np.empty((2, 0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        new_offsets = starts[lengths == width]
        columns = np.arange(width)
        new_tokens = symbols[new_offsets[:, None] + columns]
        new_ranks = np.full_like(new_tokens, table.no_merge)
        new_ranks[:, :-1] = table.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
        offsets = np.concatenate([offsets, new_offsets])
        tokens = np.vstack([tokens, new_tokens])
        ranks = np.vstack([ranks, new_ranks])
        active = ranks.min(axis=1) < table.no_merge
        merged[offsets[~active, None] + columns] = tokens[~active]
        offsets, (tokens, ranks) = offsets[active], _merge_once(
            tokens[active], ranks[active], table
        )

    is_token = merged != _TOMBSTONE
    return (
        np.cumsum(np.r_[False, is_token])[np.r_[starts, len(symbols)]],
        merged[is_token],
    )


def _merge_once(
    tokens: np.ndarray, ranks: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    n_words, width = tokens.shape
    rows = np.arange(n_words)
    merge_pos = ranks.argmin(axis=1)
    tokens[rows, merge_pos] = table.results[ranks[rows, merge_pos]]
    ranks[rows, merge_pos] = table.no_merge
    keep = np.arange(width) != merge_pos[:, None] + 1
    tokens = tokens[keep].reshape(n_words, width - 1)
    ranks = ranks[keep].reshape(n_words, width - 1)
    for pair_pos in (merge_pos - 1, merge_pos):
        in_bounds = (pair_pos >= 0) & (pair_pos < width - 2)
        row, left = rows[in_bounds], pair_pos[in_bounds]
        ranks[row, left] = table.ranks(tokens[row, left], tokens[row, left + 1])
    return tokens, ranks


def _merge_by_heap(tokens: list[int], table: MergeTable) -> list[int]:
    """Merge one word in place. Each merge overwrites the left token and tombstones the right."""
    end, results = len(tokens), table.results
    next_pos = list(range(1, end + 1))
    prev_pos = list(range(-1, end))

    def get_pair_rank(left: int) -> int:
        if left < 0 or tokens[left] == _TOMBSTONE or next_pos[left] == end:
            return table.no_merge
        return table.by_pair.get(
            tokens[left] << 32 | tokens[next_pos[left]], table.no_merge
        )

    heap = sorted((get_pair_rank(left), left) for left in range(end))
    while heap[0][0] < table.no_merge:
        rank, left = heapq.heappop(heap)
        if rank == get_pair_rank(left):
            right = next_pos[left]
            tokens[left], tokens[right] = int(results[rank]), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            heapq.heappush(heap, (get_pair_rank(prev_pos[left]), prev_pos[left]))
            heapq.heappush(heap, (get_pair_rank(left), left))
    return tokens
