"""Whole queries against the same rules in plain Python, over small tables with odd rows."""

import hashlib
import math
import os

import pytest

from spokehouse.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_gap_filling_texts(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.gap_filling_texts(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        text, digest = texts[r.doc_id], _sha(f"1:{r.doc_id}")
        n = len(text)
        low, high = sorted(int(digest[k : k + 8], 16) % (n + 1) for k in (0, 8))
        plain, order = (int(digest[k : k + 8], 16) % 100 for k in (16, 24))
        before, gap, after = text[:low], text[low:high], text[high:]
        if not text or plain >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
            expected = (n, "plain", None, None, _sha(text))
        elif order < 20:
            expected = (n, "spm", low, high - low, _sha(f"<S>{after}<P>{before}<M>{gap}"))
        else:
            expected = (n, "psm", low, high - low, _sha(f"<P>{before}<S>{after}<M>{gap}"))
        assert tuple(r)[1:] == (*expected, _sha(text))


def _far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def test_vector_codes(spark, folder):
    kept = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            whole = [math.floor(256 * x) for x in r.embedding]
            kept[r.vec_id] = (r.label, [tuple(whole[4 * p : 4 * p + 4]) for p in range(16)])
    books = [[kept[i][1][p] for i in sorted(kept)[:64]] for p in range(16)]

    def codes(v):
        return [min(range(64), key=[_far(x, e) for e in book].__getitem__) for x, book in zip(v, books, strict=True)]

    for _ in range(2):
        found = {i: codes(v) for i, (_, v) in kept.items()}
        for p, book in enumerate(books):
            for k in range(64):
                own = [kept[i][1][p] for i in kept if found[i][p] == k]
                if own:
                    book[k] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    found = {i: codes(v) for i, (_, v) in kept.items()}
    errors = {i: sum(_far(x, book[k]) for x, k, book in zip(kept[i][1], found[i], books, strict=True)) for i in kept}
    by_label = {}
    for i, (label, _) in kept.items():
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = _sha(",".join(str(x) for book in books for e in book for x in e))
    got = {r.vec_id: tuple(r)[1:] for r in queries.vector_codes(spark, folder).collect()}
    assert got == {i: (bytes(found[i]).hex(), errors[i], by_label[kept[i][0]], digest) for i in kept}
