"""Questions from chunks of a corpus about 64-bit keys, answered range by range.

Each chunk lists its distinct keys in order. Cut at fixed places, the lists of
all chunks for one range of keys meet in one task of bounded size, however often
a key occurs: a chunk names it once.
"""

from __future__ import annotations

import numpy as np
import zstandard

#: Keys that one task compares at a time.
KEYS_PER_RANGE = 1 << 20
#: Text of one chunk. Larger chunks name frequent keys less often.
LOOKUP_BYTES = 2 << 20


def ranges_for(keys: int) -> int:
    """A power of two of ranges for at most so many keys."""
    return 1 << max(0, (-(-keys // KEYS_PER_RANGE) - 1).bit_length())


def cuts(keys: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """The ranges in which a sorted array has keys, and where they lie in it."""
    if not len(keys):
        return []
    of = (keys >> np.uint64(1)) >> np.uint64(64 - ranges.bit_length())  # two steps, as 64 bits can't be shifted out
    starts = np.flatnonzero(np.diff(of, prepend=of[0] + np.uint64(1)))
    return list(zip(of[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def planes(values: np.ndarray) -> bytes:
    """First the lowest byte of every number, then the next ones, compressed; small numbers then take little space."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed) if packed else b"", np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(from_planes(packed, np.uint64), dtype=np.uint64)
