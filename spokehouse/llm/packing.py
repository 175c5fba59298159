"""Pack token sequences of a fixed length with as little room left over as possible.

Pieces are dealt into groups that fit in a task. Each group starts from a best fit, longest first, and
then empties sequences by local search. The emptiest sequence of each group is taken apart again and
its pieces are packed with those of other groups, until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.encoder import encoder
from spokehouse.llm.words import buffers

# Pieces that one task packs.
GROUP_PIECES = 50_000

# Possible exchanges that the local search compares at a time.
_GAINS = 1 << 20

PIECES = "piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        room -= size
        by_room[room].append(k)
        rooms |= 1 << room
    return bins


def _parts(own: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """Every size that one or two pieces of a bin have, with such pieces."""
    alike: dict[int, list[int]] = {}
    for i in own:
        alike.setdefault(lengths[i], []).append(i)
    few = [i for same in alike.values() for i in same[:2]]
    return {lengths[a] + lengths[b]: (a, b) for a, b in combinations(few, 2)} | {lengths[i]: (i,) for i in few}


class _Underfull:
    """Bins with room left, found by the sizes that one or two of their pieces have. A changed bin comes back as a new one."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins: dict[int, list[int]] = {}
        self.added = 0
        # For each size, a heap of (fill, bin), which may still name bins that are gone, but not first; and the first fill.
        self.by_size: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.lowest = np.full(capacity + 1, 2 * capacity)

    def fill(self, own: list[int]) -> int:
        return sum(self.lengths[i] for i in own)

    def add(self, own: list[int]) -> None:
        self._put(self.added, own, _parts(own, self.lengths))
        self.added += 1

    def _put(self, k: int, own: list[int], sizes: Iterable[int]) -> None:
        self.bins[k] = own
        fill = self.fill(own)
        for size in sizes:
            heappush(self.by_size[size], (fill, k))
            self.lowest[size] = min(self.lowest[size], fill)

    def _take(self, k: int) -> list[int]:
        """Remove a bin; returns the sizes for which it came first."""
        first = [size for size in _parts(self.bins.pop(k), self.lengths) if self.by_size[size][0][1] == k]
        for size in first:
            heap = self.by_size[size]
            while heap and heap[0][1] not in self.bins:
                heappop(heap)
            self.lowest[size] = heap[0][0] if heap else 2 * self.capacity
        return first

    def improve(self, k: int) -> tuple[list[int], list[int]] | None:
        """Fill a bin up by the exchange that makes the sum of squared fills largest; returns both changed bins."""
        own = self.bins[k]
        first, parts, fill = self._take(k), _parts(own, self.lengths), self.fill(own)
        given, more = np.array([0, *parts]), np.arange(1, self.capacity - fill + 1)
        best, step = 0, (0, 0)
        rows = _GAINS // len(more) + 1
        for i in range(0, len(given), rows):
            gain = more * (fill + more - self.lowest[given[i : i + rows, None] + more])
            at = int(gain.argmax())
            if gain.flat[at] > best:
                best, step = gain.flat[at], (int(given[i + at // len(more)]), at % len(more) + 1)
        if not best:
            self._put(k, own, first)
            return None
        size, gained = step
        k = self.by_size[size + gained][0][1]
        other = self.bins[k]
        self._take(k)
        there, here = _parts(other, self.lengths)[size + gained], parts.get(size, ())
        return [i for i in own if i not in here] + [*there], [i for i in other if i not in there] + [*here]


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move one or two pieces to another bin, or exchange them for one or two of its pieces, until bins are empty.

    All bins with room left take part. Every step makes the sum of squared fills larger, so this ends: when no
    two bins have such a step left, or when no fewer bins could hold the pieces.
    """
    underfull = _Underfull(lengths, capacity)
    done = []

    def sort_in(own: list[int]) -> None:
        if underfull.fill(own) < capacity:
            underfull.add(own)
        else:
            done.append(own)

    for own in bins:
        sort_in(own)
    least, left = -(-sum(lengths) // capacity), len(bins)
    moved = True
    while moved and left > least:
        moved = False
        for k in sorted(underfull.bins, key=lambda k: underfull.fill(underfull.bins[k]), reverse=True):
            if left > least and k in underfull.bins and (changed := underfull.improve(k)):
                moved = True
                for own in changed:
                    if own:
                        sort_in(own)
                    else:
                        left -= 1
    return done + list(underfull.bins.values())


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut what is longer than ``capacity``; one row per piece.

    Returns ``key``, piece (from 0), start, length and ids_crc32. A NULL or empty text is its end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for i, j in buffers(texts):
                rows = []
                for k, ids in enumerate(own.encode(texts[i:j]), i):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(k, n, at, len(part := ids[at : at + capacity]), zlib.crc32(part.tobytes())) for n, at in enumerate(range(0, len(ids), capacity))]
                at, *columns = map(list, zip(*rows, strict=True))
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns, types)], names=["key", "piece", "start", "length", "ids_crc32"])

    return docs.select(key, text).mapInArrow(cut, f"key {docs.schema[key].dataType.simpleString()}, {PIECES}").withColumnRenamed("key", key)


def _group_packer(capacity: int, first_group: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs the pieces of a group. Unless it's the last group, the emptiest sequence is left open."""

    def pack_group(table: pa.Table) -> pa.Table:
        group, ids, lengths = (table.column(c).to_pylist() for c in ("group", "id", "length"))
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        open_bin = -1 if last else min(range(len(bins)), key=lambda k: sum(lengths[i] for i in bins[k]))
        rows = []
        for k, own in enumerate(bins):
            at = 0
            for i in own:
                rows.append((ids[i], lengths[i], (first_group + group[0]) * GROUP_PIECES * 2 + k, at, k == open_bin))
                at += lengths[i]
        return pa.table([pa.array(list(c)) for c in zip(*rows, strict=True)], names=["id", "length", "sequence_id", "offset", "open"])

    return pack_group


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps and at most ``capacity`` tokens.

    All columns are returned; ``sequence_id`` and ``offset`` are replaced if there. Lengths are 1 to ``capacity``.
    Repeated rows are pieces of their own.
    """
    rest = pieces.select(F.struct(*(c for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("row"), F.col(length).cast("long").alias("length")).checkpoint()
    rest = rest.withColumn("id", F.monotonically_increasing_id())
    rows, placed, used = rest, None, 0
    rest = rest.select("id", "length")
    while True:
        rest = rest.checkpoint()
        groups = max(1, -(-rest.count() // GROUP_PIECES))
        last = groups == 1

        # Neighbouring rows go to different groups, in equal numbers.
        dealt = rest.withColumn("group", F.monotonically_increasing_id() % groups)
        packed = dealt.groupBy("group").applyInArrow(_group_packer(capacity, used, last), "id long, length long, sequence_id long, offset long, open boolean").checkpoint()
        done = packed.where("not open").select("id", "sequence_id", "offset")
        placed = done if placed is None else placed.union(done)
        used += groups
        if last:
            return rows.join(placed, "id").select("row.*", "sequence_id", "offset")
        rest = packed.where("open").select("id", "length")
