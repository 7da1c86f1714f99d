"""NumPy helpers for ragged arrays: variable-length rows stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate seeded pseudorandom odd multipliers; each defines a permutation of 64-bit values."""
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(
        1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rank_in_run(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    return concat_ranges(0, np.diff(run_offsets(*keys)))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of 64-bit hashes using NumPy's much faster value sort.

    Each key's lowest bits are replaced with its index before sorting. This rarely leaves keys out
    of order, and a second sort corrects any that are.
    """
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask).view(
        np.int64
    )
    keys = keys.take(order)
    return (
        order[np.argsort(keys, kind="stable")]
        if (keys[1:] < keys[:-1]).any()
        else order
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a sliding-window minimum, maximum, AND or OR by repeatedly doubling the window."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of rows whose total weight fits `budget`. An oversized row gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating nulls as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from data and byte offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
