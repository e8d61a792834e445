"""Vectorized building blocks for work on runs of bytes inside a task."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Scramble integers, so that every bit of a result depends on every bit of its input."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut pieces into consecutive runs, each within ``limit`` plus the size of its last piece."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def to_list_array(values, sizes) -> pa.Array:
    """Cut values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def find_words(
    texts: list[bytes], in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Locate the longest runs of bytes for which the 256 flags of ``in_word`` are set.

    Returns the texts' bytes joined by spaces, each word's start and size in them, and each
    text's number of words.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = in_word.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    first_words = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return data, starts, ends - starts, np.diff(first_words)


class SpanHasher:
    """64-bit polynomial hashes of any spans of one byte array, from its prefix sums."""

    def __init__(self, data: np.ndarray):
        self._powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            mix_hash(np.arange(256)).take(data) * self._powers[:-1], out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Equal spans get equal hashes, wherever and in whichever array they lie."""
        aligned = (self._sums[starts + sizes] - self._sums[starts]) * self._powers[
            -1 - starts
        ]
        return mix_hash(aligned * np.uint64(pow(int(self._powers[-1]), -1, 1 << 64)))
