"""Language of texts, and of the spans of texts that mix languages.

Each word is scored under every language that uses its script, by how common its runs of four
bytes are there. The best path through a text's words, at a price for each change of language,
cuts the text into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.words import WordBuffer, buffers, byte_class

UNKNOWN = "und"
# What a change of language costs, in natural logarithms of probability.
SWITCH = 20.0
# Byte runs are counted in this many slots.
SLOTS = 1 << 16
# A language is a candidate for a script that at least this share of its words is written in.
SCRIPT_SHARE = 0.01

# First code point of each script's range: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai and Lao,
# Tibetan and Burmese, Georgian, Hangul, Ethiopic and others, Latin additions, Greek additions, marks, kana, Han, Hangul, others.
SCRIPT_STARTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD7B0])
SCRIPT_NAMES = ["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "burmese", "georgian", "hangul", "ethiopic", "latin", "greek", "marks", "kana", "han", "hangul", "other"]
_SCRIPT_IDS = np.array([SCRIPT_NAMES.index(x) for x in SCRIPT_NAMES])

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_FOLDED = np.where(LETTERS, np.arange(256), 0).astype(np.uint32)
_FOLDED[0x41:0x5B] += 0x20

RESULT = "struct<lang: string, score: double, spans: array<struct<lang: string, first: int, last: int>>>"
_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))


def _slots(words: WordBuffer) -> np.ndarray:
    """Slot of the run of four bytes that ends at each byte; what isn't a letter counts as a gap."""
    b = np.concatenate([np.zeros(3, np.uint32), _FOLDED[words.data]])
    run = b[3:] | b[2:-1] << np.uint32(8) | b[1:-2] << np.uint32(16) | b[:-3] << np.uint32(24)
    return (run * np.uint32(2654435761)) >> np.uint32(16)


def _scripts(words: WordBuffer) -> np.ndarray:
    """Script of each word's first letter."""
    b = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead, second, third = (b[words.begin + k] for k in range(3))
    point = np.where(lead < 0x80, lead, np.where(lead < 0xE0, (lead & 0x1F) << 6 | second & 0x3F, (lead & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F))
    point[lead >= 0xF0] = 0x20000
    return _SCRIPT_IDS[np.where(point >= 0x20000, 16, np.searchsorted(SCRIPT_STARTS, point, side="right") - 1)]


def _path(scores: np.ndarray, switch: float) -> np.ndarray:
    """Best language of each word, given that each change costs ``switch``."""
    n, k = scores.shape
    total, back, best = scores[0].tolist(), [], range(k)
    for row in scores[1:].tolist():
        top = max(best, key=total.__getitem__)
        over = total[top] - switch
        back.append([j if total[j] >= over else top for j in best])
        total = [max(total[j], over) + row[j] for j in best]
    at = max(best, key=total.__getitem__)
    path = [at]
    for step in reversed(back):
        at = step[at]
        path.append(at)
    return np.array(path[::-1])


@dataclass
class LanguageModel:
    languages: list[str]
    logs: np.ndarray  # log-probability of each slot by language
    uses: np.ndarray  # whether a language uses a script

    def _scores(self, words: WordBuffer) -> np.ndarray:
        scores = np.empty((len(words.begin), len(self.languages)), np.float64)
        slots = _slots(words)
        for k in range(len(self.languages)):
            sums = np.concatenate([[0.0], np.cumsum(self.logs[k][slots], dtype=np.float64)])
            scores[:, k] = sums[words.end + 1] - sums[words.begin]
        fits = self.uses[_scripts(words)]
        fits[~fits.any(axis=1)] = True
        scores[~fits] -= 1e4
        return scores

    def detect(self, texts: list[bytes | None]) -> Iterator[dict | None]:
        """Per text its language, the share of its letters in that language, and its spans by word number."""
        words = WordBuffer(texts, LETTERS)
        if not self.languages or not len(words.begin):
            yield from [None] * len(texts)
            return
        scores, sizes = self._scores(words), words.end - words.begin
        for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if i == j:
                yield None
                continue
            own = scores[i:j]
            usual = int(own.sum(axis=0).argmax())
            # The most that other languages could gain over any stretch of words. If a change costs more, there is none.
            others = own.copy()
            others[:, usual] = -np.inf
            gain = np.concatenate([[0.0], np.cumsum(others.max(axis=1) - own[:, usual])])
            settled = len(self.languages) == 1 or (gain - np.minimum.accumulate(gain)).max() <= SWITCH
            path = np.full(j - i, usual) if settled else _path(own, SWITCH)
            letters = np.bincount(path, sizes[i:j], len(self.languages))
            cut = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), j - i]
            top = int(letters.argmax())
            yield {"lang": self.languages[top], "score": float(letters[top] / letters.sum()), "spans": [{"lang": self.languages[path[a]], "first": a, "last": b - 1} for a, b in zip(cut[:-1], cut[1:], strict=True)]}


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count byte runs per language over all rows that have a text and a language.

    The driver gets one row per language and slot seen, so at most ``SLOTS`` small rows a language.
    """
    n_scripts = len(SCRIPT_NAMES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).cast(pa.binary()).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for name in set(langs.tolist()):
                own = [texts[i] for i in np.flatnonzero(langs == name)]
                table = tables.setdefault(name, np.zeros(SLOTS + n_scripts, np.int64))
                for i, j in buffers(own):
                    words = WordBuffer(own[i:j], LETTERS)
                    table[:SLOTS] += np.bincount(_slots(words)[(words.data > 0) & (LETTERS[words.data] | np.roll(LETTERS[words.data], 1))], minlength=SLOTS)
                    table[SLOTS:] += np.bincount(_scripts(words), minlength=n_scripts)
        for name, table in tables.items():
            slot = np.flatnonzero(table)
            yield pa.record_batch({"lang": pa.array([name] * len(slot), pa.string()), "slot": pa.array(slot, pa.int64()), "n": pa.array(table[slot])})

    rows = labelled.select(text, lang).dropna().mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(rows.column("lang").to_pylist(), object)
    names = sorted(set(langs.tolist()))
    counts = np.zeros((len(names), SLOTS + n_scripts))
    at = {name: k for k, name in enumerate(names)}
    counts[[at[x] for x in langs.tolist()], rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    runs, scripts = counts[:, :SLOTS] + 0.5, counts[:, SLOTS:]
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(names, np.log(runs / runs.sum(axis=1, keepdims=True)).astype(np.float32), uses.T.copy())


def detect(model: LanguageModel, text: Column) -> Column:
    """Language of each whole text: a struct of lang, score (share of letters in it) and spans (by word number, from 0).

    NULL, empty texts and texts without any letter are ``und`` with score 0 and no spans, and so is every text if the
    model has no language.
    """

    @F.arrow_udf(RESULT)
    def detected(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        found = [x or {"lang": UNKNOWN, "score": 0.0, "spans": []} for i, j in buffers(texts) for x in model.detect(texts[i:j])]
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", _SPANS)]))

    return detected(F.when(text.rlike(r"\p{L}"), text))
