"""Quality scores of texts, learned from labelled ones.

A text is described by a few statistics. Random cosine features of them stand in for a Gaussian
kernel, so kernel ridge regression comes down to one small linear system, whose matrix is summed
over partitions. An ascending step function then turns raw scores into shares of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.words import WordBuffer, buffers, byte_class, mix

FEATURES = 256
RIDGE = 1e-3
SEED = 17
# Raw scores are rounded to this step before they are calibrated, which bounds what the driver gets.
STEP = 0.002

# Shares of bytes that are told apart: upper case, digits, full stops and commas, exclamation marks, symbols, bars, spaces, line ends.
_CLASSES = [byte_class((65, 90)), byte_class((48, 57)), byte_class((44, 44), (46, 46)), byte_class((33, 33), (63, 63)), byte_class((35, 38), (42, 42), (60, 60), (62, 62)), byte_class((124, 124)), byte_class((32, 32), (9, 9)), byte_class((10, 10))]
STATISTICS = len(_CLASSES) + 6


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``STATISTICS`` figures per whole text; zeros for NULL and empty ones."""
    words = WordBuffer(texts)
    sizes = np.maximum(np.diff(words.offsets) - 1, 1)
    out = np.zeros((len(texts), STATISTICS))
    for k, flags in enumerate(_CLASSES):
        sums = np.concatenate([[0], np.cumsum(flags[words.data])])
        out[:, k] = np.sqrt((sums[words.offsets[1:] - 1] - sums[words.offsets[:-1]]) / sizes)
    n, doc = np.maximum(words.counts, 1), np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    h = words.hashes()

    def distinct(keys: np.ndarray, texts_of: np.ndarray) -> np.ndarray:
        _, at = np.unique(mix(keys + mix(texts_of)), return_index=True)
        return np.bincount(texts_of[at].astype(np.int64), minlength=len(n))

    inner = doc[2:] == doc[:-2]
    triples = (mix(mix(h[:-2]) + h[1:-1]) + h[2:])[inner]
    out[:, -6] = np.log1p(words.counts)
    out[:, -5] = np.bincount(doc.astype(np.int64), words.end - words.begin, len(n)) / n / 8
    out[:, -4] = distinct(h, doc) / np.sqrt(n) / 8
    out[:, -3] = 1 - distinct(triples, doc[2:][inner]) / np.maximum(n - 2, 1) if len(h) else 0
    out[:, -2] = np.bincount(doc[1:][(h[1:] == h[:-1]) & (doc[1:] == doc[:-1])].astype(np.int64), minlength=len(n)) / n
    out[:, -1] = np.bincount(doc.astype(np.int64), (words.end - words.begin) ** 2, len(n)) / n / 100
    out[words.counts == 0] = 0
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None  # raw scores, ascending, and the share of good texts at each
    shares: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        turns, shift = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS), rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.sqrt(2 / FEATURES) * np.cos(np.clip((x - self.mean) / self.scale, -8, 8) @ turns + shift)
        return np.column_stack([z, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.round(np.clip(self.features(x) @ self.weights, -1, 2) / STEP) * STEP

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.ones(len(x)) if self.weights is None else np.interp(self.raw(x), self.steps, self.shares)


def ascending_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The ascending sequence nearest to ``values`` by weighted squares: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, wa, na), (b, wb, nb) = pools[-2:]
            pools[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def describe(text: Column) -> Column:
    """Statistics of each whole text as an array."""

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        rows = [statistics(texts[i:j]) for i, j in buffers(texts)]
        return pa.array(list(np.concatenate(rows)) if rows else [], pa.list_(pa.float64()))

    return described(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from rows (statistics, label) with label 0 or 1; rows where either is NULL are left out.

    Without any row every text gets score 1, as nothing speaks against it. The driver gets one small matrix.
    """
    labelled = labelled.select("statistics", F.col("label").cast("double").alias("label")).dropna().checkpoint()
    moments = labelled.select(F.posexplode("statistics").alias("k", "v")).groupBy("k").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("scale")).orderBy("k").collect()
    if not moments:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    model = QualityModel(np.array([r["mean"] for r in moments]), np.array([r["scale"] + 1e-3 for r in moments]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                z = model.features(_matrix(part.column(0)))
                total += z.T @ np.column_stack([z, part.column(1).to_numpy()])
        yield pa.record_batch({"i": pa.array(range(FEATURES + 1), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.array(x) for x in table.column("row").to_pylist())
        return pa.table({"i": table.column("i")[:1], "row": pa.array([total], pa.list_(pa.float64()))})

    parts = labelled.mapInArrow(equations, "i int, row array<double>").groupBy("i").applyInArrow(add, "i int, row array<double>")
    system = np.array([r["row"] for r in sorted(parts.collect(), key=lambda r: r["i"])])
    gram, target = system[:, :-1], system[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] * np.eye(len(gram)) + 1e-6 * np.eye(len(gram)), target)

    @F.arrow_udf("double")
    def raw(rows: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(rows)))

    binned = labelled.groupBy(raw("statistics").alias("raw")).agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("raw").toArrow()
    model.steps = binned.column("raw").to_numpy()
    model.shares = ascending_fit(binned.column("share").to_numpy(), binned.column("n").to_numpy())
    return model


def score(model: QualityModel, described: Column) -> Column:
    """Chance from 0 to 1 that a text with these statistics is a good one."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.score(_matrix(rows)), 0, 1))

    return scored(described)
