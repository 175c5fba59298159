"""Compress vectors to one byte per part, with codebooks learned in whole numbers.

Each task lays the parts of its vectors along a Hilbert curve and cuts them into blocks, kept with the
box around them and their sum. A learning round compares boxes with codebook entries first. Most entries
are too far from all of a block to be the nearest to any of its points; only the others are compared with
the points, and a block for which one entry is left counts by its sum. Nothing is shuffled but the sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

# Components are kept as whole numbers of 1/256.
SCALE = 256
# Largest whole number, so that distances stay exact in 64 bits.
LARGEST = 1 << 24
BLOCK_POINTS = 32
# Bits per axis of the Hilbert curve; finer detail hardly changes the blocks.
CURVE_BITS = 8


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on a Hilbert curve. ``points`` has one row per axis, of numbers below 2**bits."""
    x = points.astype(np.uint64)
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cubes to the smallest
        bit, below = np.uint64(level), np.uint64((1 << level) - 1)
        for axis in range(len(x)):
            mirrored = (x[axis] >> bit) & np.uint64(1) == 1
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & below).astype(np.uint64)
            x[0] ^= np.where(mirrored, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & np.uint64(1) == 1, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << np.uint64(1)) | ((axis >> np.uint64(level)) & np.uint64(1))
    return keys


def curve_order(points: np.ndarray) -> np.ndarray:
    """Positions of the points (one per row) in the order of the curve through them."""
    axes = (points - points.min(axis=0)).T[:64]
    bits = min(CURVE_BITS, 64 // len(axes))
    shift = max(0, int(axes.max()).bit_length() - bits)
    return np.argsort(hilbert_keys(axes >> shift, bits), kind="stable")


class Blocks:
    """Points of one part (one per row) in blocks along the curve, with the box around each block and its sum."""

    def __init__(self, points: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray):
        self.points, self.order, self.low, self.high, self.total = points, order, low, high, total
        self.first = np.arange(0, len(points), BLOCK_POINTS)
        self.sizes = np.diff(self.first, append=len(points))

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order = curve_order(points)
        points = points[order]
        first = np.arange(0, len(points), BLOCK_POINTS)
        low, high, total = (f.reduceat(points, first, axis=0) for f in (np.minimum, np.maximum, np.add))
        return cls(points, order, low, high, total)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """Flags per block and entry, set if the entry may be the nearest to a point in the block's box."""
        below, above = self.low[:, None] - book, book - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def nearest(self, book: np.ndarray, whole: np.ndarray | None = None) -> np.ndarray:
        """The nearest entry of each point, the first of equally near ones.

        Blocks with one entry on their shortlist get it unseen. ``whole`` is set for them if given.
        """
        listed = self.shortlists(book)
        lengths = listed.sum(axis=1)
        codes = np.repeat(listed.argmax(axis=1), self.sizes)
        if whole is not None:
            whole[:] = lengths == 1
        spread = int(max(self.high.max(initial=0), book.max(initial=0)) - min(self.low.min(initial=0), book.min(initial=0)))
        number = np.int32 if spread**2 * book.shape[1] < 1 << 31 else np.int64
        entries = book.astype(number)
        for length in np.unique(lengths[lengths > 1]):
            blocks = np.flatnonzero(lengths == length)
            short = np.nonzero(listed[blocks])[1].reshape(-1, length)
            at = np.minimum(self.first[blocks, None] + np.arange(BLOCK_POINTS), len(self.points) - 1)
            points = self.points[at].astype(number)
            far = np.zeros((*at.shape, length), number)
            for axis in range(book.shape[1]):
                far += (points[:, :, None, axis] - entries[short, axis][:, None]) ** 2
            # places past the end of a last, shorter block repeat the last point
            codes[at] = np.take_along_axis(short, far.argmin(axis=2), axis=1)
        return codes

    def sums(self, book: np.ndarray) -> np.ndarray:
        """Per entry the sum of the points nearest to it, and last their number."""
        whole = np.zeros(len(self.first), bool)
        codes = self.nearest(book, whole)
        single = ~np.repeat(whole, self.sizes)
        out = np.zeros((len(book), book.shape[1] + 1), np.int64)
        np.add.at(out, codes[self.first[whole]], np.column_stack([self.total[whole], self.sizes[whole]]))
        loose = np.column_stack([self.points[single], np.ones(single.sum(), np.int64)])
        np.add.at(out, codes[single], loose)
        return out


@dataclass(frozen=True)
class Compressed:
    """``rows`` hold the key, the carried columns, ``code`` (binary, a byte per part) and ``error`` (long)."""

    rows: DataFrame
    codebooks: np.ndarray  # part, entry, component

    def codebooks_sha256(self) -> str:
        """SHA-256 of all components, in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _parts(vectors: pa.ListArray, parts: int, size: int) -> np.ndarray:
    """The vectors as whole numbers: part, vector, component."""
    if not (np.diff(vectors.offsets.to_numpy()) == size).all():
        raise ValueError(f"all vectors must have {size} components, like the first one")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(SCALE))
    if (np.abs(values) > LARGEST).any():
        raise ValueError(f"components must lie within {LARGEST // SCALE} of 0")
    return values.astype(np.int64).reshape(len(vectors), parts, size // parts).transpose(1, 0, 2)


def _load(batch: pa.RecordBatch, row: int, parts: int) -> list[Blocks]:
    """The blocks of each part from a row that ``compress`` has stored."""
    points, order, low, high, total = (np.frombuffer(batch[c][row].as_buffer(), t) for c, t in _STORED)
    n = len(order) // parts
    boxes = (x.reshape(parts, -1, points.size // order.size).astype(np.int64) for x in (low, high, total))
    held = zip(points.reshape(parts, n, -1), order.reshape(parts, n), *boxes, strict=True)
    return [Blocks(*part) for part in held]


_STORED = (("points", np.int32), ("order", np.int32), ("low", np.int32), ("high", np.int32), ("total", np.int64))


def compress(vectors: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2, carried: list[str] | None = None) -> Compressed:
    """Cut vectors into equal parts and give each the number of the nearest entry in its part's codebook.

    Vectors that are NULL or hold a NULL, infinite or undefined component drop; all others must have the same number
    of components, a multiple of ``parts``. A codebook starts as the parts of the vectors with the smallest keys
    (NULL keys last) and has fewer entries if there are fewer vectors. In each round an entry becomes the mean,
    rounded down, of the parts nearest to it; unused entries stay. ``error`` is the squared distance from a vector to
    its entries, in whole numbers of 1/256 squared. Repeated rows are coded alike and count as often as they occur.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte, so there can be 1 to 256 entries")
    names = [key, *(carried or [])]
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(usable).select(F.struct(*names).alias("named"), numbers.alias("vector"))
    head = kept.orderBy(F.col("named")[key].asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    size = len(head[0].vector) if head else parts
    if size == 0 or size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = _parts(pa.array([r.vector for r in head], pa.list_(pa.float64())), parts, size)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                blocks = [Blocks.of(p) for p in _parts(batch["vector"], parts, size)]
                named = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["named"])
                held = [pa.array([b"".join(getattr(b, c).astype(t).tobytes() for b in blocks)], pa.binary()) for c, t in _STORED]
                yield pa.record_batch([named, *held], ["named", *(c for c, _ in _STORED)])

    named_type = kept.schema["named"].dataType
    stored_type = StructType([StructField("named", ArrayType(named_type)), *(StructField(c, BinaryType()) for c, _ in _STORED)])
    stored = kept.mapInArrow(store, stored_type).checkpoint()
    for _ in range(rounds if head else 0):
        books = _next_books(stored, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                named = batch["named"].slice(row, 1).flatten()
                codes, error = np.zeros((len(named), parts), np.uint8), np.zeros(len(named), np.int64)
                for p, (blocks, book) in enumerate(zip(_load(batch, row, parts), books, strict=True)):
                    nearest = blocks.nearest(book)
                    codes[blocks.order, p] = nearest
                    error[blocks.order] += ((blocks.points - book[nearest]) ** 2).sum(axis=1)
                coded = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(named), [None, pa.py_buffer(codes.tobytes())])
                yield pa.record_batch([*named.flatten(), coded.cast(pa.binary()), pa.array(error)], [*names, "code", "error"])

    coded_type = StructType([*named_type.fields, StructField("code", BinaryType()), StructField("error", LongType())])
    return Compressed(stored.mapInArrow(code, coded_type).checkpoint(), books)


def _next_books(stored: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: the mean of the parts nearest to each entry. The driver gets one number per entry and component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for p, blocks in enumerate(_load(batch, row, len(books))):
                    totals[p] += blocks.sums(books[p])
        used = np.flatnonzero(totals)
        yield pa.record_batch({"place": pa.array(used), "total": pa.array(totals.ravel()[used])})

    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    found = stored.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)
