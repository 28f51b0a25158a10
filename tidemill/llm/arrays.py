"""NumPy helpers for hashing and for ragged arrays, stored as contiguous segments of one flat array."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of `window_size` hashes, ordered by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of `2 ** num_bits` rows."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_run_ids(lengths: ArrayLike) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each segment of `values` along the first axis. Empty segments reduce to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values[: offsets[-1]], offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def nested(
    offsets: np.ndarray, values: ArrayLike | Mapping[str, ArrayLike]
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values. A mapping of fields produces lists of structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric Arrow list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    ), lists.flatten().to_numpy(zero_copy_only=False)


class TimeMajorLayout:
    """A time-major layout for processing a batch of variable-length sequences one time step at a time.

    `order` holds the element indices sorted by time step, then by descending sequence length.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        self._running = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self.order = offsets[longest_first][
            concat_ranges(0, self._running)
        ] + lengths_to_run_ids(self._running)

    def steps(self, backwards: bool = False):
        """Yield aligned (previous, current) slices of `order` for each time step after the first."""
        starts = lengths_to_bounds(self._running).tolist()
        batch_sizes = self._running.tolist()
        for step in range(1, len(batch_sizes))[:: -1 if backwards else 1]:
            yield slice(starts[step - 1], starts[step - 1] + batch_sizes[step]), slice(
                starts[step], starts[step + 1]
            )

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Reorder the last axis of `values` from time-major order back to the original sequence order."""
        restored = np.empty_like(values)
        restored[..., self.order] = values
        return restored
