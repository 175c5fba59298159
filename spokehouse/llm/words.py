"""Words of whole texts as numpy arrays.

Many texts are laid end to end in one byte buffer, so that finding, hashing and
counting words costs a few array operations per buffer instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Texts are handled in buffers of about this many bytes; a longer text gets a buffer of its own.
BUFFER_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, set for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words are runs of anything but ASCII white space.
VISIBLE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Words are runs of ASCII letters and digits and of everything outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A 64-bit code per byte; A-Z share the codes of a-z, which lower-cases for free."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def buffers(texts: Sequence[bytes | None], limit: int = BUFFER_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into slices [i, j) of about ``limit`` bytes each."""
    start = size = 0
    for i, text in enumerate(texts):
        more = len(text) if text else 0
        if i > start and size + more > limit:
            yield start, i
            start, size = i, 0
        size += more
    if start < len(texts):
        yield start, len(texts)


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same for either case of A-Z."""
    size = 1 << max(21, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(size, _MULTIPLIER)[: len(data)], out=sums[1:])
    back = _powers(size, pow(_MULTIPLIER, -1, 1 << 64))
    return mix((sums[end] - sums[begin]) * back[begin])


class WordBuffer:
    """The words of some texts: ``begin`` and ``end`` bytes in ``data``; text ``i`` has words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: Sequence[bytes | None], word_bytes: np.ndarray = VISIBLE):
        self.texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b" ".join(self.texts) + b" ", np.uint8)
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = word_bytes[self.data]
        step = np.diff(inside)
        self.begin = np.flatnonzero(step == 1)
        self.end = np.flatnonzero(step == -1)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in self.texts])]).astype(np.int64)
        self.first = np.searchsorted(self.begin, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, the same for either case of A-Z."""
        return hash_spans(self.data, self.begin, self.end)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[start], np.add.reduceat(counts, start)


def pack(values: np.ndarray) -> bytes:
    """An integer array as bytes that compress well: the first bytes of all values, then the second ones, and so on."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(blob: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys, packed as differences."""
    return pack(np.diff(keys, prepend=np.zeros(1, keys.dtype)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob, np.uint64), dtype=np.uint64)
