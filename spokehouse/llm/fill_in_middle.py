"""Move a middle part of each text to its end, so that a model learns to fill gaps.

Cuts are drawn in characters but made in UTF-8 bytes. A learned index leads from one to the other:
straight segments predict where the n-th character begins, and stored residuals correct them exactly.
"""

from __future__ import annotations

import hashlib
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.llm.words import buffers

# Bytes by which a segment may miss the beginning of a character. One more, for rounding, still fits a residual.
MAX_ERROR = 126
# Characters by which a segment first tries to grow.
FIRST_STEP = 1 << 10


def _reach(offsets: np.ndarray) -> tuple[int, float]:
    """How many of the offsets one line from the first can meet, and the slope that does."""
    low, high, upto, step = -np.inf, np.inf, 1, FIRST_STEP
    while upto < len(offsets):
        rise = offsets[upto : upto + step] - offsets[0]
        run = np.arange(upto, upto + len(rise))
        lows = np.maximum.accumulate(np.concatenate([[low], (rise - MAX_ERROR) / run]))
        highs = np.minimum.accumulate(np.concatenate([[high], (rise + MAX_ERROR) / run]))
        if lows[-1] > highs[-1]:
            met = int(np.argmax(lows > highs)) - 1
            return upto + met, (lows[met] + highs[met]) / 2
        low, high, upto, step = lows[-1], highs[-1], upto + len(rise), step * 2
    return len(offsets), (low + high) / 2 if upto > 1 else 0.0


class RankIndex:
    """Ascending offsets by rank, held as segments and one byte per offset.

    A segment is as long as one slope can predict all its offsets within ``MAX_ERROR``. The offsets may rise by at
    most ``MAX_ERROR`` at a time.
    """

    def __init__(self, offsets: np.ndarray):
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            size, slope = _reach(offsets[at:])
            starts.append(at)
            slopes.append(slope)
            at += size
        self.starts = np.array(starts, np.int64)
        self.slopes = np.array(slopes, np.float64)
        self.bases = offsets[self.starts]
        segments = np.repeat(np.arange(len(starts)), np.diff(self.starts, append=len(offsets)))
        self.residuals = (offsets - self._predict(np.arange(len(offsets)), segments)).astype(np.int8)

    def _predict(self, ranks: np.ndarray, segments: np.ndarray) -> np.ndarray:
        return self.bases[segments] + np.floor(self.slopes[segments] * (ranks - self.starts[segments])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of the given ranks."""
        return self._predict(ranks, np.searchsorted(self.starts, ranks, side="right") - 1) + self.residuals[ranks]


@dataclass(frozen=True)
class Gaps:
    """How gaps are made: marks of the parts, and shares in percent."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    gap_percent: int = 90  # of texts that get a gap
    suffix_first_percent: int = 20  # of those, texts that begin with the suffix
    seed: int = 1

    def marks(self) -> list[bytes]:
        return [m.encode() for m in (self.prefix, self.suffix, self.middle)]


def _draw(seed: int, key: str | None) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the text's id alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{key or ''}".encode()).digest()[:16])


def _make_gaps(gaps: Gaps, texts: list[bytes | None], keys: list[str | None]) -> list[tuple]:
    """(characters, form, characters before the gap, characters in it, output or None if it's the text) of each text."""
    data = b"".join(t or b"" for t in texts)
    begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    index = RankIndex(np.append(begins, len(data)))
    edges = np.concatenate([[0], np.cumsum([len(t or b"") for t in texts])])
    first = np.searchsorted(begins, edges)
    prefix, suffix, middle = marks = gaps.marks()
    out: list[tuple] = []
    cuts = []
    for i, (text, key) in enumerate(zip(texts, keys, strict=True)):
        n = int(first[i + 1] - first[i])
        a, b, plain, order = _draw(gaps.seed, key)
        if n == 0 or plain % 100 >= gaps.gap_percent or any(m in text for m in marks):
            out.append((n, "plain", None, None, None))
            continue
        low, high = sorted((a % (n + 1), b % (n + 1)))
        cuts.append((i, first[i] + low, first[i] + high))
        out.append((n, "spm" if order % 100 < gaps.suffix_first_percent else "psm", low, high - low, None))
    if cuts:
        which, low, high = np.array(cuts).T
        for i, x, y in zip(which.tolist(), index[low].tolist(), index[high].tolist(), strict=True):
            before, gap, after = data[edges[i] : x], data[x:y], data[y : edges[i + 1]]
            parts = (suffix, after, prefix, before) if out[i][1] == "spm" else (prefix, before, suffix, after)
            out[i] = (*out[i][:4], b"".join((*parts, middle, gap)))
    return out


def fill_in_middle(text: Column, key: Column, gaps: Gaps = Gaps()) -> Column:
    """A struct per text: ``n`` characters, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain": empty and NULL texts, texts
    that hold a mark themselves, and a share of the others stay as they are, with NULL counts of characters. The cuts
    depend on ``key`` and the seed alone, so repeated rows get the same ones; a NULL key counts as an empty one.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        raw, names = texts.cast(pa.binary()).to_pylist(), keys.to_pylist()
        rows = [row for i, j in buffers(raw) for row in _make_gaps(gaps, raw[i:j], names[i:j])]
        n, form, before, gap, output = zip(*rows, strict=True) if rows else [()] * 5
        held = pa.array(output, pa.binary())
        written = pa.Array.from_buffers(pa.string(), len(held), held.buffers(), held.null_count)
        columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()), pa.array(gap, pa.int64()), written]
        return pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"])

    made = cut(text, key.cast("string"))
    return made.withField("output", F.coalesce(made["output"], text, F.lit("")))


def restore(output: Column, form: Column, gaps: Gaps = Gaps()) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in (gaps.prefix, gaps.suffix, gaps.middle)))
    one, two, gap = (F.get(parts, k) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, gap, two)).when(form == "spm", F.concat(two, gap, one)).otherwise(output)
