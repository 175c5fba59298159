"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from spokehouse.llm.words import hash_spans

# Parts of words a process remembers before it starts afresh, at about 40 bytes each.
REMEMBERED = 2_000_000

# What the pattern of a word-by-word tokenizer parts: these endings, runs of letters, single digits, runs of other marks.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_KINDS = np.full(256, _MARK, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = _LETTER


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it's visible, else the next one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


class TextEncoder:
    """Encodes texts as the tokenizer does, without special tokens.

    A tokenizer that parts words by ``PATTERN`` and drops white space encodes each part on its own, and most parts
    have come before. So their ids are remembered, and texts of ASCII and accented Latin letters are put together
    from them. Other texts, and all texts for other kinds of tokenizers, go through the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        names = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers") or []]
        self.by_parts = (
            [x.get("type") for x in steps] == ["Split", "ByteLevel"]
            and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": PATTERN}, "Removed", True)
            and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
            and names == ["NFC", "Replace", "Lowercase"]
            and all(x["content"].startswith("<|") for x in rules["added_tokens"])
        )
        self.characters = _byte_characters()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of parts, ascending, and where their ids lie in the pool
        self.start = self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[bytes]) -> None:
        """Encode new parts. The hashes ascend and none is known."""
        tokenize, characters = self.tokenizer.model.tokenize, self.characters
        ids = [[t.id for t in tokenize(p.decode("latin-1").translate(characters))] for p in parts]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        start = len(self.pool) + np.cumsum(size) - size
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.size = np.insert(self.known, at, hashes), np.insert(self.start, at, start), np.insert(self.size, at, size)
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))])

    def _from_parts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8).copy()
        accented = np.flatnonzero(data[:-1] == 0xC3) + 1
        accented = accented[data[accented] < 0x9F]
        data[accented] += 0x20  # capital letters
        kind = _KINDS[data]
        before = np.concatenate([[_SPACE], kind[:-1]])
        first = (kind != _SPACE) & ((kind != before) | (kind == _DIGIT))
        for ending in ENDINGS:
            at = np.flatnonzero((data == ord("'")) & first)
            at = at[at + len(ending) < len(data)]
            for k, letter in enumerate(ending, 1):
                at = at[data[at + k] == letter]
            first[at + 1] = False
            first[at + len(ending) + 1] = kind[at + len(ending) + 1] != _SPACE
        edge = first | ((kind == _SPACE) & (before != _SPACE))
        edges = np.flatnonzero(edge)
        opens = np.flatnonzero(first[edges])
        begin, end = edges[opens], edges[opens + 1] if len(opens) else edges[:0]
        hashes, where, back = np.unique(hash_spans(data, begin, end), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[i:j] for i, j in zip(begin[where[new]].tolist(), end[where[new]].tolist(), strict=True)])
        at = np.searchsorted(self.known, hashes)
        size, start = self.size[at][back], self.start[at][back]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(start - upto[:-1], size) + np.arange(upto[-1])]
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        return ids, np.diff(upto[np.searchsorted(begin, offsets)])

    def encode(self, texts: Sequence[bytes | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for NULL."""
        texts = [t or b"" for t in texts]
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        easy = [i for i, t in enumerate(texts) if self.by_parts and _is_plain(t)]
        if easy:
            ids, sizes = self._from_parts([texts[i] for i in easy])
            for i, own in zip(easy, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
                out[i] = own
        hard = sorted(set(range(len(texts))).difference(easy))
        for i in hard:
            out[i] = np.array(self.tokenizer.encode_batch_fast([texts[i].decode("utf-8", "replace")], add_special_tokens=False)[0].ids, np.uint32)
        return out


def _is_plain(text: bytes) -> bool:
    """Whether a text has only ASCII and Latin-1 letters, and nothing like a special token."""
    if b"<|" in text:
        return False
    if text.isascii():
        return True
    data = np.frombuffer(text, np.uint8)
    after = data[1:][data[:-1] == 0xC3]
    return not ((data >= 0xC0) & (data != 0xC3)).any() and not ((after == 0x97) | (after == 0xB7)).any()


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The process's encoder of a tokenizer file; tasks that share a process share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
