"""Perplexity under an interpolated modified Kneser-Ney model of word pairs.

The corpus is counted in Spark: distinct words first, whose sorted hashes give each word an
id, then distinct word pairs. Words and pairs are merged bucket by bucket into files of sorted keys
with their counts in the shared folder, and the scoring tasks memory-map these files. A larger
corpus makes longer files, not more of them, so what a text costs to score doesn't grow with it.
Nothing passes through the driver but one summary row per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.shared_files import mounted, new_array, new_folder
from spokehouse.llm.words import WordBuffer, buffers, pack, pack_sorted, sum_by_key, unpack, unpack_sorted

# Tokens counted per bucket of word pairs; a bucket is merged in memory.
BUCKET_TOKENS = 1 << 20
# Distinct keys a counting task holds before it sends them on.
HELD_KEYS = 1 << 20

# Figures of 2**16 words are summed up at a time.
FIGURE_BITS = 16

# Files, at most, for each of the words, the pairs and the figures of words.
FILE_BITS = 7

_FIGURES = pa.schema({"part": pa.int64(), "ids": pa.binary(), "figures": pa.binary()})
_SPECTRA = pa.schema({"part": pa.int64(), "spectrum": pa.list_(pa.int64())})

# Hash of the token that ends each text. Word hashes hit it with a chance of 2**-64.
_END = np.uint64(0x656E646F66746578)

SCORE_TYPE = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts with an end token after each, and the position after each text's last token."""
    words = WordBuffer(texts)
    ends = words.first[1:] + np.arange(1, len(texts) + 1)
    tokens = np.full(ends[-1] if len(ends) else 0, _END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends - 1] = False
    tokens[inner] = words.hashes()
    return tokens, ends


def _held(chunks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge counted keys until enough are held."""
    held, size = [], 0
    for keys, counts in chunks:
        held.append((keys, counts))
        size += len(keys)
        if size >= HELD_KEYS:
            merged = sum_by_key(*map(np.concatenate, zip(*held, strict=True)))
            if len(merged[0]) > HELD_KEYS // 2:
                yield merged
                held, size = [], 0
            else:
                held, size = [merged], len(merged[0])
    if held:
        yield sum_by_key(*map(np.concatenate, zip(*held, strict=True)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes | None]]:
    for batch in batches:
        texts = batch.column(0).cast(pa.binary()).to_pylist()
        for i, j in buffers(texts):
            yield texts[i:j]


def _blobs(bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; the keys come sorted by bucket, then key."""
    start = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, int)
    spans = list(zip(start, [*start[1:], len(bucket)], strict=True))
    return pa.record_batch(
        {
            "bucket": pa.array(bucket[start], pa.int64()),
            "keys": pa.array([pack_sorted(keys[i:j]) for i, j in spans], pa.binary()),
            "counts": pa.array([pack(counts[i:j].astype(np.uint32)) for i, j in spans], pa.binary()),
        }
    )


def _merged(counted: Iterator[tuple[int, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum a bucket's counts now and then, so that little more than its distinct keys is held."""
    held, size, room = [], 0, HELD_KEYS
    for _, keys, counts in counted:
        held.append((unpack_sorted(keys), unpack(counts, np.uint32).astype(np.int64)))
        size += len(held[-1][0])
        if size > room:
            held = [sum_by_key(*map(np.concatenate, zip(*held, strict=True)))]
            size = len(held[0][0])
            room = 2 * size + HELD_KEYS
    return sum_by_key(*map(np.concatenate, zip(*held, strict=True)))


def _in_order(rows: DataFrame, column: str, per_file: int) -> DataFrame:
    """Bring the rows of each file into one task, in the order of a column that tells their places in the files."""
    return rows.repartition(F.floor(F.col(column) / per_file)).sortWithinPartitions(column)


def _by_file(batches: Iterator[pa.RecordBatch], per_file: int) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each file; the first column tells the file."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, lambda row: row[0] // per_file)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the places that hold it."""
    order = np.argsort(part, kind="stable")
    start = np.flatnonzero(np.diff(part[order], prepend=-2))
    for i, j in zip(start, [*start[1:], len(order)], strict=True):
        yield int(part[order[i]]), order[i:j]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many keys were counted once to four times.

    Small or odd corpora can ask for none at all; a tenth is always kept for what was never seen.
    """
    n1, n2, n3, n4 = (max(float(x), 0.5) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def _spectrum(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass
class PairModel:
    """A counted corpus: where its files are, and the few figures that hold for all of it."""

    folder: str
    word_bits: int  # words are cut into 2**word_bits files by their hashes
    offsets: np.ndarray  # id of the first word of each file, and the number of words
    train_tokens: int
    pair_buckets: int = 1
    file_pairs: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # pairs in each file
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    unseen_share: float = 1.0  # of the single-word probabilities, what the discounts leave to all words alike

    def __post_init__(self) -> None:
        self._open: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_open"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"_open": {}}

    def _map(self, name: str, dtype: np.dtype | type) -> np.ndarray:
        if name not in self._open:
            self._open[name] = np.memmap(f"{self.folder}/{name}", dtype, "r")
        return self._open[name]

    @property
    def n_words(self) -> int:
        return int(self.offsets[-1])

    @property
    def pair_types(self) -> int:
        return int(self.file_pairs.sum())

    @property
    def count_type(self) -> np.dtype:
        """Holds any count of the corpus."""
        return np.dtype(np.uint32 if self.train_tokens < 1 << 32 else np.int64)

    @property
    def buckets_per_file(self) -> int:
        return ((self.pair_buckets - 1) >> FILE_BITS) + 1

    @property
    def figures_per_file(self) -> int:
        """Runs of 2**FIGURE_BITS words whose figures share a file."""
        return (self.n_words >> FIGURE_BITS >> FILE_BITS) + 1

    @property
    def width(self) -> int:
        """Range of the second word's part in a pair's key."""
        return (self.n_words + 1) // self.pair_buckets + 1

    @property
    def span(self) -> int:
        """Range of the keys of a bucket of pairs."""
        return (self.n_words + 1) * self.width

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words; -1 for words that the corpus doesn't have."""
        distinct, back = np.unique(hashes, return_inverse=True)
        ids = np.full(len(distinct), -1, np.int64)
        cut = np.searchsorted(distinct >> np.uint64(64 - self.word_bits), np.arange((1 << self.word_bits) + 1, dtype=np.uint64))
        for k in np.flatnonzero(cut[1:] > cut[:-1]):
            if self.offsets[k + 1] > self.offsets[k]:
                known, asked = self._map(f"words-{k}", np.uint64), distinct[cut[k] : cut[k + 1]]
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                ids[cut[k] : cut[k + 1]] = np.where(known[at] == asked, at + self.offsets[k], -1)
        return ids[back]

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """How often the corpus has each word; zero for id -1."""
        out = np.zeros(len(ids), np.int64)
        for k, mine in _by_part(np.searchsorted(self.offsets, ids, side="right") - 1):
            if k >= 0:
                out[mine] = self._map(f"word_counts-{k}", np.int64)[ids[mine] - self.offsets[k]]
        return out

    def figures(self, ids: np.ndarray) -> np.ndarray:
        """Per word: pairs it begins (all, and kinds seen once, twice, more often) and kinds of pairs it ends."""
        out = np.zeros((len(ids), 5), np.int64)
        if self.pair_types:
            size = self.figures_per_file << FIGURE_BITS
            for k, mine in _by_part(ids // size):
                if k >= 0:
                    out[mine] = self._map(f"figures-{k}", self.count_type).reshape(-1, 5)[ids[mine] - k * size]
        return out

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Keys of word pairs, in the order of their buckets. Both words tell the bucket, so a frequent word fills none alone."""
        b = np.int64(self.pair_buckets)
        return ((left + right) % b).astype(np.uint64) * np.uint64(self.span) + (left * np.int64(self.width) + right // b).astype(np.uint64)

    def pair_counts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How often the corpus has each pair; zero where a word is unknown."""
        out = np.zeros(len(left), np.int64)
        known = np.flatnonzero((left >= 0) & (right >= 0))
        keys = self.pair_keys(left[known], right[known])
        order = np.argsort(keys)
        keys, known = keys[order], known[order]
        starts = np.arange(len(self.file_pairs), dtype=np.uint64) * np.uint64(self.buckets_per_file * self.span)
        cut = np.append(np.searchsorted(keys, starts), len(keys))
        for k in np.flatnonzero((cut[1:] > cut[:-1]) & (self.file_pairs > 0)):
            asked, stored = keys[cut[k] : cut[k + 1]], self._map(f"pairs-{k}", np.uint64)
            at = np.minimum(np.searchsorted(stored, asked), len(stored) - 1)
            out[known[cut[k] : cut[k + 1]]] = np.where(stored[at] == asked, self._map(f"pair_counts-{k}", self.count_type)[at], 0)
        return out

    def score(self, texts: list[bytes | None]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability under single-word counts and under this model."""
        tokens, ends = _tokens(texts)
        start = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        distinct, back = np.unique(tokens, return_inverse=True)
        ids = self.word_ids(distinct)
        counts, own = self.word_counts(ids), self.figures(ids)
        kinds = own[:, 4]
        alone = np.maximum(kinds - self.word_discounts[np.minimum(kinds, 3)], 0) / max(self.pair_types, 1) + self.unseen_share / (self.n_words + 1)
        base = np.log10((counts + 1) / (self.train_tokens + self.n_words + 1))

        ids = ids[back]
        left = np.concatenate([[self.n_words], ids[:-1]])
        left[start] = self.n_words
        before = own[np.concatenate([[0], back[:-1]])]
        before[start] = self.figures(np.array([self.n_words]))
        total = np.maximum(before[:, 0], 1)
        rest = np.where(before[:, 0] > 0, before[:, 1:4] @ self.pair_discounts[1:] / total, 1.0)
        pairs = self.pair_counts(left, ids)
        p = np.maximum(pairs - self.pair_discounts[np.minimum(pairs, 3)], 0) / total + rest * alone[back]
        return {
            "n_tokens": ends - start,
            "n_known": np.add.reduceat((counts > 0)[back].astype(np.int64), start),
            "base_score": np.add.reduceat(base[back], start),
            "score": np.add.reduceat(np.log10(p), start),
        }


def _count_words(corpus: DataFrame, text: str, folder: str, bucket_bits: int) -> PairModel:
    word_bits = min(FILE_BITS, bucket_bits)
    per_file = 1 << (bucket_bits - word_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _held(np.unique(_tokens(t)[0], return_counts=True) for t in _texts(batches)):
            yield _blobs((keys >> np.uint64(64 - bucket_bits)).astype(np.int64), keys, counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, rows in _by_file(batches, per_file):
            words = tokens = 0
            with new_array(f"{folder}/words-{k}") as key_file, new_array(f"{folder}/word_counts-{k}") as count_file:
                for _, same in groupby(rows, itemgetter(0)):
                    keys, counts = _merged(same)
                    key_file.write(keys)
                    count_file.write(counts)
                    words, tokens = words + len(keys), tokens + int(counts.sum())
            yield pa.record_batch({"file": [k], "words": [words], "tokens": [tokens]})

    parts = corpus.select(text).mapInArrow(count, "bucket long, keys binary, counts binary")
    sizes = np.zeros((1 << word_bits, 2), np.int64)
    for row in _in_order(parts, "bucket", per_file).mapInArrow(merge, "file long, words long, tokens long").collect():
        sizes[row.file] = row.words, row.tokens
    return PairModel(folder, word_bits, np.concatenate([[0], np.cumsum(sizes[:, 0])]), int(sizes[:, 1].sum()))


def _count_pairs(corpus: DataFrame, text: str, model: PairModel, bucket_tokens: int) -> None:
    model.pair_buckets = model.train_tokens // bucket_tokens + 1
    span = np.uint64(model.span)

    def pairs_of(texts: list[bytes | None]) -> np.ndarray:
        tokens, ends = _tokens(texts)
        ids = model.word_ids(tokens)
        left = np.concatenate([[model.n_words], ids[:-1]])
        left[ends[:-1]] = model.n_words
        return model.pair_keys(left, ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for texts in _texts(batches):
            held.append(pairs_of(texts))
            if sum(map(len, held)) >= HELD_KEYS:
                yield summed(held)
                held = []
        if held:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return _blobs((keys // span).astype(np.int64), keys, counts)

    def figures_of(keys: np.ndarray, counts: np.ndarray, bucket: int) -> Iterator[tuple[int, bytes, bytes]]:
        """What a bucket's pairs add to the figures of their words, in runs of words."""
        left, right = np.divmod((keys - np.uint64(bucket) * span).astype(np.int64), model.width)
        right = right * model.pair_buckets + (bucket - left) % model.pair_buckets
        ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
        own = np.zeros((len(ids), 5), np.uint32)
        one = np.minimum(counts, 3)
        own[:, 0] = np.bincount(at[: len(left)], counts, len(ids))
        for k in (1, 2, 3):
            own[:, k] = np.bincount(at[: len(left)][one == k], minlength=len(ids))
        own[:, 4] = np.bincount(at[len(left) :], minlength=len(ids))
        part = ids >> FIGURE_BITS
        cut = [*np.flatnonzero(np.diff(part, prepend=-1)), len(ids)]
        for i, j in zip(cut[:-1], cut[1:], strict=True):
            yield int(part[i]), pack_sorted(ids[i:j].astype(np.uint64)), pack(own[i:j].ravel())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, rows in _by_file(batches, model.buckets_per_file):
            spectrum = np.zeros(4, np.int64)
            pairs = 0
            with new_array(f"{model.folder}/pairs-{k}") as key_file, new_array(f"{model.folder}/pair_counts-{k}") as count_file:
                for bucket, same in groupby(rows, itemgetter(0)):
                    keys, counts = _merged(same)
                    key_file.write(keys)
                    count_file.write(counts.astype(model.count_type))
                    spectrum += _spectrum(counts)
                    pairs += len(keys)
                    yield pa.record_batch(list(map(list, zip(*figures_of(keys, counts, bucket), strict=True))), schema=_FIGURES)
            yield pa.record_batch([[-1], [b""], [pack(np.array([*spectrum, k, pairs]))]], schema=_FIGURES)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, rows in _by_file(batches, model.figures_per_file):
            if k < 0:
                found = [unpack(figures, np.int64).tolist() for _, _, figures in rows]
                yield pa.record_batch([[-1] * len(found), found], schema=_SPECTRA)
                continue
            spectrum = np.zeros(4, np.int64)
            with new_array(f"{model.folder}/figures-{k}") as file:
                for part, same in groupby(rows, itemgetter(0)):
                    own = np.zeros((min(1 << FIGURE_BITS, model.n_words + 1 - (part << FIGURE_BITS)), 5), np.int64)
                    for _, ids, figures in same:
                        own[unpack_sorted(ids).astype(np.int64) - (part << FIGURE_BITS)] += unpack(figures, np.uint32).reshape(-1, 5)
                    file.write(own.astype(model.count_type))
                    spectrum += _spectrum(own[:, 4])
            yield pa.record_batch([[k], [spectrum.tolist()]], schema=_SPECTRA)

    parts = corpus.select(text).mapInArrow(count, "bucket long, keys binary, counts binary")
    figures = _in_order(parts, "bucket", model.buckets_per_file).mapInArrow(merge, "part long, ids binary, figures binary")
    pairs, words = np.zeros(4), np.zeros(4)
    model.file_pairs = np.zeros((model.pair_buckets - 1) // model.buckets_per_file + 1, np.int64)
    for row in _in_order(figures, "part", model.figures_per_file).mapInArrow(gather, "part long, spectrum array<long>").collect():
        if row.part < 0:
            *spectrum, k, model.file_pairs[k] = row.spectrum
            pairs += spectrum
        else:
            words += row.spectrum
    model.pair_discounts, model.word_discounts = _discounts(pairs), _discounts(words)
    more = model.n_words - words[0] - words[1]  # words that end three kinds of pairs or more
    taken = np.array([words[0], words[1], more]) @ model.word_discounts[1:]
    model.unseen_share = float(taken / model.pair_types)


def fit(corpus: DataFrame, text: str = "text", bucket_tokens: int = BUCKET_TOKENS) -> PairModel:
    """Count a corpus. A NULL text counts as an empty one; without any text the model knows no word.

    ``bucket_tokens`` are merged in memory at a time; it doesn't change any score.
    """
    tasks = max(1, corpus.select(text).rdd.getNumPartitions())
    model = _count_words(corpus, text, mounted(new_folder(corpus.sparkSession, "language-model")), min(12, (tasks - 1).bit_length() + 2))
    if model.train_tokens:
        _count_pairs(corpus, text, model, bucket_tokens)
    return model


def score(model: PairModel, text: Column) -> Column:
    """Figures of each whole text as a struct: n_tokens, n_known, base_score and score (log10 probabilities).

    A text's words and its end are its tokens. An empty or NULL text has the end token alone.
    """

    @F.arrow_udf(SCORE_TYPE)
    def scored(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        parts = [model.score(texts[i:j]) for i, j in buffers(texts)]
        columns = {k: np.concatenate([p[k] for p in parts]) for k in ("n_tokens", "n_known", "base_score", "score")}
        return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))

    return scored(text)
