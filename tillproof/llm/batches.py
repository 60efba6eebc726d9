"""Handling Arrow batches inside tasks with a bounded amount of memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_SLICE_SIZE = 1 << 20


def iter_slices(
    arrays: Iterable[pa.Array], size: int = DEFAULT_SLICE_SIZE
) -> Iterator[pa.Array]:
    """The texts or lists, whole and in order, about ``size`` bytes or items at a time."""
    for array in arrays:
        measure = (
            pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
        )
        ends = np.cumsum(measure(array).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for start, stop in pairwise([0, *cuts, len(array)]):
            yield array[start:stop]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more vectors of equal length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(vectors[0]))


def group_by_vector_length(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, pa.Table | pa.RecordBatch]:
    """The rows, divided by the length of their ``vector``."""
    lengths = pc.list_value_length(rows["vector"])
    return {
        size: rows.filter(pc.equal(lengths, size))
        for size in lengths.unique().to_pylist()
    }
