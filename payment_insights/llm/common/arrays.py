"""Index arithmetic and hashing on flat arrays, for use on executors.

Variable-length rows are stored contiguously in one array, so that row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per chunk. Intermediate arrays use about ten times as much memory.
CHUNK_BYTES = 256 * 1024

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values as consecutive ids starting at 0."""
    return pc.dictionary_encode(values).indices.to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of each `values[start:end]`, in constant time per span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values) + 1)[1:], out=sums[1:])
    polynomials = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(values) + 1)[
        starts
    ]
    return splitmix64(polynomials + (ends - starts).astype(np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    n_computed = 1
    while n_computed < count:
        next_block = powers[n_computed : 2 * n_computed]
        np.multiply(
            powers[: len(next_block)], pow(base, n_computed, 2**64), out=next_block
        )
        n_computed *= 2
    return powers


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most one row."""
    starts = np.flatnonzero(
        differs_from_previous(counts_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(sizes)])
    )


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to `texts` in chunks of bounded size and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in chunk_slices(byte_lengths(texts))]
    )
