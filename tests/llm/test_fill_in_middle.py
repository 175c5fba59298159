"""Gaps in texts: exact cuts by the learned index, shares of forms, and the way back."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import fill_in_middle as fim


@pytest.mark.parametrize("steps", [[1], [1, 2], [1, 2, 3, 4], [4, 1]])
def test_index_gives_back_every_offset(steps):
    rng = random.Random(len(steps))
    runs = [rng.choice(steps) for _ in range(40)]
    offsets = np.cumsum([0] + [s for s in runs for _ in range(rng.randrange(1, 3000))])
    index = fim.RankIndex(offsets)
    assert np.array_equal(index[np.arange(len(offsets))], offsets)
    assert len(index.starts) <= 1 + 2 * len(runs)


def test_index_of_even_text_is_one_segment():
    assert len(fim.RankIndex(np.arange(0, 3_000_000, 3)).starts) == 1
    assert len(fim.RankIndex(np.array([5])).starts) == 1


def _expected(key, text):
    """The same rules over Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    before, gap, after = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return n, "spm", low, high - low, f"<S>{after}<P>{before}<M>{gap}"
    return n, "psm", low, high - low, f"<P>{before}<S>{after}<M>{gap}"


def test_forms_match_plain_python_and_texts_come_back(spark, make_docs):
    rng = random.Random(3)
    letters = "ab \n\\$éß語😀"
    rows = [(i, "".join(rng.choices(letters, k=rng.randrange(60)))) for i in range(300)]
    rows += [(None, "no id"), (7, None), (8, ""), (9, "has <M> in it"), (10, "語"), (11, "x" * 3_000_000 + "é" * 5)]
    rows += rows[:5]
    docs = make_docs(rows).select("doc_id", "text", fim.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    got = docs.select("doc_id", "text", "made.*", fim.restore(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(got) == len(rows)
    assert {r.form for r in got} == {"psm", "spm", "plain"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_no_documents(make_docs):
    docs = make_docs([])
    assert docs.select(fim.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("made.*").count() == 0
