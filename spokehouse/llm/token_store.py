"""Token ids of a collection in binary files, documents in ascending order of their ids.

A file holds the ids of all its documents end to end, then where documents end and which ids they
have as Elias-Fano codes, then their sizes. An Elias-Fano code keeps an ascending sequence in about
two bits more per value than its gaps need, and finds any value from a sample of positions.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.encoder import encoder
from spokehouse.llm.shared_files import file_system, new_file
from spokehouse.llm.words import buffers

# Of every so many values, the place of the first is kept.
SAMPLED = 512


@dataclass
class EliasFano:
    """An ascending sequence of whole numbers: low bits side by side, high parts as gaps between set bits."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    places: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLED].astype(np.uint32 if n == 0 or ones[-1] < 1 << 32 else np.uint64))

    def _lows(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + self._lows(0, self.count)

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the few bytes that hold it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        begin = int(self.places[i // SAMPLED])
        end = int(self.places[i // SAMPLED + 1]) if i // SAMPLED + 1 < len(self.places) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :]
        one = begin + int(np.flatnonzero(bits)[i % SAMPLED])
        return ((one - i) << self.low_bits) + int(self._lows(i, i + 1)[0])

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.places]


def _write(uri: str, documents: Iterator[tuple[int | None, np.ndarray]], kind: type) -> tuple[int, int]:
    keys, ends, at = [], [], 0
    with new_file(uri) as f:
        for key, ids in documents:
            f.write(ids.astype(kind).tobytes())
            at += len(ids)
            keys.append(key)
            ends.append(at)
        nulls = keys.count(None)
        base = keys[nulls] if nulls < len(keys) else 0
        codes = [EliasFano.encode(np.array(ends, np.uint64)), EliasFano.encode(np.array([k - base for k in keys[nulls:]], np.uint64))]
        about = {"type": np.dtype(kind).name, "ids": at, "nulls": nulls, "base": base, "codes": []}
        for code in codes:
            about["codes"].append({"count": code.count, "low_bits": code.low_bits, "parts": [[p.dtype.name, len(p)] for p in code.parts()]})
            for part in code.parts():
                f.write(part.tobytes())
        footer = json.dumps(about).encode()
        f.write(footer + len(footer).to_bytes(8, "little"))
    return len(keys), at


class TokenFile:
    """A written file: ``keys`` (document ids), ``ends`` (Elias-Fano code of where each document ends) and its ids."""

    def __init__(self, uri: str):
        store, path = file_system(uri)
        self._file = store.open_input_file(path)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        about = json.loads(self._file.read_at(length, size - 8 - length))
        self.type = np.dtype(about["type"])
        at, codes = about["ids"] * self.type.itemsize, []
        for code in about["codes"]:
            parts = []
            for name, count in code["parts"]:
                bytes_ = count * np.dtype(name).itemsize
                parts.append(np.frombuffer(self._file.read_at(bytes_, at), name))
                at += bytes_
            codes.append(EliasFano(code["count"], code["low_bits"], *parts))
        self.ends = codes[0]
        self.keys = [None] * about["nulls"] + (codes[1].decode() + about["base"]).tolist()

    def ids(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of this file, end id included."""
        begin = self.ends[i - 1] if i else 0
        return self._read(begin, self.ends[i])

    def _read(self, begin: int, end: int) -> np.ndarray:
        width = self.type.itemsize
        return np.frombuffer(self._file.read_at((end - begin) * width, begin * width), self.type).astype("<u4")

    def documents(self, step: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, place in the file and token ids, read about ``step`` ids at a time."""
        ends = np.concatenate([[0], self.ends.decode()])
        i = 0
        while i < len(self.keys):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + step, side="right")) - 1)
            ids = self._read(int(ends[i]), int(ends[j]))
            for k in range(i, j):
                yield self.keys[k], int(ends[k]), ids[ends[k] - ends[i] : ends[k + 1] - ends[i]]
            i = j


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """Encode every whole text, add ``end_id`` and write the ids to files in ``folder``; returns each file and the ids before it.

    ``key`` is a whole number. Documents with a NULL id come first; those that share an id lie side by side in any
    order. A NULL or empty text is its end id alone. Other columns are not read. An empty table makes no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(tokenizer), TaskContext.get().partitionId()
        kind = np.uint16 if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in chain([first], batches):
                keys, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
                for i, j in buffers(texts):
                    for k, ids in zip(keys[i:j], own.encode(texts[i:j]), strict=True):
                        yield k, np.append(ids, np.uint32(end_id))

        uri = f"{folder}/part-{part:06d}.tokens"
        count, ids = _write(uri, documents(), kind)
        yield pa.record_batch({"part": [part], "uri": [uri], "documents": [count], "ids": [ids]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), text).repartitionByRange("key").sortWithinPartitions("key")
    files = sorted(ordered.mapInArrow(write, "part long, uri string, documents long, ids long").collect())
    before = np.cumsum([0, *(f.ids for f in files)]).tolist()
    return [(f.uri, b) for f, b in zip(files, before, strict=False)]


def read_tokens(spark: SparkSession, files: list[tuple[str, int]], key: str = "doc_id") -> DataFrame:
    """What the files hold, one row per document: ``key``, start (ids of all documents before it), n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = [(k, before + at, len(ids), zlib.crc32(ids.tobytes())) for k, at, ids in TokenFile(uri).documents()]
                yield pa.record_batch([pa.array(list(c), pa.int64()) for c in zip(*rows, strict=True)], names=[key, "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(files, "uri string, before long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
