"""Find benchmark items inside documents.

An item's windows of consecutive words must lie in a document whole, so of each window one
shingle is enough to look for: the one that fewest places in the documents have. A shuffle join
on these shingles brings places and windows together; where the window fits between the
document's ends around that place, its words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.words import ALPHANUMERIC, WordBuffer, buffers, mix, sum_by_key

WINDOW = 10
SHINGLE = 3
# A filter of fixed size keeps most other shingles out of the shuffle, however many items there are.
FILTER_BITS = 22


def _shingles(words: WordBuffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every shingle of ``size`` words that lies in one text."""
    h = words.hashes()
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(h))  # words from here to the text's end
    at = np.flatnonzero(left >= size)
    mixed = np.full(len(at), size, np.uint64)
    for k in range(size):
        mixed = mix(mixed + h[at + k])
    return mixed.view(np.int64), at


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def _filter(shingles: DataFrame) -> np.ndarray:
    """Flags of the slots that the shingles fall in; at most 2**FILTER_BITS small rows come to the driver."""
    slots = shingles.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[slots.column("slot").to_numpy()] = True
    return np.packbits(flags)


def _windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Rows (item, words, place, shingle): every shingle of every window, with its place in the window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            for i, j in buffers(texts, 1 << 16):
                buffer = WordBuffer(texts[i:j], ALPHANUMERIC)
                data = buffer.data.tobytes().lower()
                words = [data[a:b].decode("utf-8", "replace") for a, b in zip(buffer.begin.tolist(), buffer.end.tolist(), strict=True)]
                by_size = {s: dict(zip(*(x.tolist() for x in reversed(_shingles(buffer, s))), strict=True)) for s in range(1, SHINGLE + 1)}
                rows = []
                for item, first, n in zip(ids[i:j], buffer.first.tolist(), buffer.counts.tolist(), strict=False):
                    size = min(window, n)
                    part = min(SHINGLE, size)
                    for start in range(first, first + n - size + 1) if n else ():
                        rows += [(item, words[start : start + size], p, by_size[part][start + p]) for p in range(size - part + 1)]
                if rows:
                    yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64()), strict=True)], names=["item", "words", "place", "shingle"])

    return items.select(F.col(key).cast("string"), text).mapInArrow(cut, "item string, words array<string>, place int, shingle long")


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit`` (words inside an occurring window) and ``items`` (their ids as sorted strings).

    Words are runs of letters and digits; A-Z and a-z are the same. An item of fewer words than ``window`` is one
    window; one without words never occurs. There is one row per input row, repeated or not. A NULL text has no
    words; an item whose id is NULL makes hits but isn't listed. Other columns are neither read nor returned.
    """
    parts = _windows(items, item_key, item_text, window).checkpoint()
    sizes = [r.n for r in parts.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct().collect()]
    wanted = _filter(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(wanted).view(bool)
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for i, j in buffers(texts):
                buffer = WordBuffer(texts[i:j], ALPHANUMERIC)
                for size in sizes:
                    hashes = _shingles(buffer, size)[0]
                    held.append(np.unique(hashes[flags[_slot(hashes)]], return_counts=True))
                held = [sum_by_key(*map(np.concatenate, zip(*held, strict=True)))]
        yield pa.record_batch({"shingle": pa.array(held[0][0]), "places": pa.array(held[0][1])})

    places = docs.select(text).mapInArrow(count, "shingle long, places long").groupBy("shingle").agg(F.sum("places").alias("places"))
    # The rarest shingle of each window. Where one has no place at all, the window doesn't occur.
    ranked = parts.join(places, "shingle", "left").groupBy("item", "words").agg(F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "shingle", "place")).alias("rarest"))
    rare = ranked.where("rarest.places > 0").select("item", "words", "rarest.shingle", "rarest.place").checkpoint()
    rarest = _filter(rare)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(rarest).view(bool)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for i, j in buffers(texts):
                buffer = WordBuffer(texts[i:j], ALPHANUMERIC)
                found: list[list[dict]] = [[] for _ in range(i, j)]
                for size in sizes:
                    hashes, at = _shingles(buffer, size)
                    hit = flags[_slot(hashes)]
                    at, hashes = at[hit], hashes[hit]
                    doc = np.searchsorted(buffer.first, at, side="right") - 1
                    # A window of fewer words than SHINGLE is the shingle itself and needs no words around it.
                    around = window - size if size == SHINGLE else 0
                    for d, a, h in zip(doc.tolist(), at.tolist(), hashes.tolist(), strict=True):
                        first, last = int(buffer.first[d]), int(buffer.first[d + 1])
                        low, high = max(first, a - around), min(last, a + size + around)
                        near = [buffer.data[buffer.begin[w] : buffer.end[w]].tobytes().lower().decode("utf-8", "replace") for w in range(low, high)]
                        found[d].append({"shingle": h, "at": a - first, "low": low - first, "near": near})
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.array(buffer.counts[: j - i], pa.int64()), pa.array(found, _FOUND)], names=["key", "n_words", "found"])

    kind = docs.schema[key].dataType.simpleString()
    marked = docs.select(key, text).mapInArrow(search, f"key {kind}, n_words long, found array<struct<shingle: bigint, at: int, low: int, near: array<string>>>")
    marked = marked.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    start = F.col("at") - F.col("place")
    near = marked.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*")
    fits = (start >= 0) & (start + F.size("words") <= F.col("n_words"))
    same = F.when(fits, F.slice("near", start - F.col("low") + 1, F.size("words")) == F.col("words"))
    hits = near.join(rare, "shingle").where(same).select("row", "item", start.alias("start"), (start + F.size("words")).alias("end"))

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda sum_, x: F.struct((sum_.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, sum_.upto))).alias("n"), F.greatest(sum_.upto, x.end).alias("upto")),
        lambda sum_: sum_.n,
    )
    per_row = hits.groupBy("row").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return marked.select("row", "key", "n_words").join(per_row, "row", "left").select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


_FOUND = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("low", pa.int32()), ("near", pa.list_(pa.string()))]))
