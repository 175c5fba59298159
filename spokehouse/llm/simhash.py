"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits meet half-way: each sends out every variant of itself
within half the allowed distance, and equal variants come together in one shuffle. An odd
distance leaves one bit over, so variants leave out a block of bits in turn, and what meets is
linked where the left-out bits differ in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.components import connected_components, spanning_links
from spokehouse.llm.skew import join_fresh

SEED = 42
BLOCK_BITS = 16
# Variants that one task gathers and sorts.
TASK_VARIANTS = 2_000_000
# Shingles whose bits are counted at a time.
_STEP = 1 << 17


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = text.lower().split() if text else []  # of bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    line = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begin = np.concatenate([[0], end[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(begin[:n].tolist(), end[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _STEP):
        ones += np.unpackbits(hashes[i : i + _STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a whole text's word shingles, repeats included; 0 for NULL and for texts without words."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle) for x in texts.cast(pa.binary())], pa.int64())

    return simhash(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _variants(max_bits: int) -> list[tuple[int, int, int]]:
    """(block, bits to flip, bits to keep) of every variant."""
    full = (1 << 64) - 1
    blocks = [((1 << BLOCK_BITS) - 1) << k for k in range(0, 64, BLOCK_BITS)] if max_bits % 2 else [0]
    flips = [0, *(1 << k for k in range(64))] if max_bits >= 2 else [0]
    return [(k, _signed(f), _signed(full & ~block)) for k, block in enumerate(blocks) for f in flips if not f & block]


def _links(block: np.ndarray, key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that meet in a key."""
    order = np.lexsort((key, block))
    block, key, prints = block[order], key[order], prints[order]
    same = (key[1:] == key[:-1]) & (block[1:] == block[:-1])
    met = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    group = np.cumsum(np.concatenate([[True], ~same]))[met] if len(key) else np.zeros(0, int)
    block, key, prints = block[met], key[met], prints[met]
    if max_bits % 2 == 0:
        code = group
    else:
        # The left-out bits of each variant. One that hasn't flipped a bit yet can do so here.
        shift = (block * BLOCK_BITS).astype(np.uint64)
        mask = np.uint64((1 << BLOCK_BITS) - 1)
        own = (prints.view(np.uint64) >> shift) & mask
        code = (group << BLOCK_BITS) | own.astype(np.int64)
        if max_bits >= 2:
            whole = np.flatnonzero((prints.view(np.uint64) & ~(mask << shift)) == key.view(np.uint64))
            code = np.concatenate([code, *(code[whole] ^ (1 << k) for k in range(BLOCK_BITS))])
            prints = np.concatenate([prints, *[prints[whole]] * BLOCK_BITS])
    order = np.argsort(code, kind="stable")
    code, prints = code[order], prints[order]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, int)
    code, heads = code[first], prints[first]
    left, right = [prints], [np.repeat(heads, np.diff(first, append=len(prints)))]
    for k in range(BLOCK_BITS if max_bits % 2 else 0):
        at = np.minimum(np.searchsorted(code, code ^ (1 << k)), len(code) - 1)
        there = code[at] == code ^ (1 << k)
        left.append(heads[there])
        right.append(heads[at[there]])
    a, b = np.concatenate(left), np.concatenate(right)
    apart = a != b
    return spanning_links(a[apart], b[apart])


def near_duplicates(docs: DataFrame, max_bits: int = 3, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest id it is linked to, directly or through others.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, one row per input row; other columns are
    neither read nor returned. Fingerprints link at ``max_bits`` (0 to 3) differing bits or fewer. Documents
    without words share fingerprint 0. Repeated rows get the same answer; a NULL id never names a component
    that has other ids.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    marked = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("key").alias("first")).checkpoint()
    variants = _variants(max_bits)
    tasks = prints.count() * len(variants) // TASK_VARIANTS + 1

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if held:
            node, root = _links(*map(np.concatenate, zip(*held, strict=True)), max_bits)
            yield pa.record_batch({"a": pa.array(node), "b": pa.array(root)})

    each = F.explode(F.array(*(F.struct(F.lit(k).cast("byte").alias("block"), F.lit(f).cast("long").alias("flip"), F.lit(m).cast("long").alias("keep")) for k, f, m in variants)))
    sent = prints.select("print", each.alias("v")).select("v.block", F.col("print").bitwiseXOR(F.col("v.flip")).bitwiseAND(F.col("v.keep")).alias("key"), "print")
    roots = connected_components(sent.repartition(tasks, "block", "key").mapInArrow(meet, "a long, b long"))
    rooted = prints.join(roots.select(F.col("node").alias("print"), "root"), "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = join_fresh(rooted, smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")
