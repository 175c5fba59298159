"""Vector codes against a plain search over all entries."""

import itertools
import math
import random

import numpy as np
import pytest

from spokehouse.llm import vector_codes
from spokehouse.llm.vector_codes import Blocks, compress, hilbert_keys


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_point_in_steps_of_one(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(points.T, bits)
    assert sorted(keys.tolist()) == list(range(len(points)))
    path = points[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [2, 300, 1 << 23])
def test_shortlists_lose_no_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (1001, 4))
    points[300:700] = points[300]
    book = rng.integers(-spread, spread, (64, 4))
    book[40] = book[3]
    blocks = Blocks.of(points)
    far = ((blocks.points[:, None] - book) ** 2).sum(axis=2)
    assert np.array_equal(blocks.nearest(book), far.argmin(axis=1))
    expected = [[*blocks.points[far.argmin(axis=1) == k].sum(axis=0), (far.argmin(axis=1) == k).sum()] for k in range(64)]
    assert np.array_equal(blocks.sums(book), expected)


def _plain(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry, in Python numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for i, v in kept}
    first = sorted(cut)[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def codes(v):
        return [min(range(len(books[p])), key=lambda k: (far(v[p], books[p][k]), k)) for p in range(parts)]

    for _ in range(rounds):
        found = {i: codes(v) for i, v in cut.items()}
        for p in range(parts):
            for k in range(len(first)):
                own = [cut[i][p] for i in cut if found[i][p] == k]
                if own:
                    books[p][k] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    return {i: (bytes(codes(v)), sum(far(v[p], books[p][k]) for p, k in enumerate(codes(v)))) for i, v in cut.items()}, books


def test_codes_match_a_plain_search(spark):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 700)]  # a third are alike
    rows += [(-5, None), (-4, [None] * 12), (-3, [float("nan")] * 12), (-2, [float("inf")] + [0.0] * 11)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows], "vec_id long, v array<double>, named string, vector int").repartition(5)
    found = compress(table, "vec_id", "v", parts=4, entries=16, rounds=2, carried=["named", "vector"])
    expected, books = _plain(rows, 4, 16, 2)
    got = found.rows.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == expected
    assert len(got) == 700 and {(r.named, r.vector) for r in got} == {("x", None)}
    assert [[tuple(e) for e in b] for b in found.codebooks.tolist()] == books


def test_few_and_no_vectors(spark):
    schema = "vec_id long, v array<float>"
    few = compress(spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [1.0, 1.0])], schema), "vec_id", "v", parts=2)
    assert sorted(r.error for r in few.rows.collect()) == [0, 0, 0]
    assert few.codebooks.shape == (2, 3, 1)
    none = compress(spark.createDataFrame([(1, None)], schema), "vec_id", "v")
    assert none.rows.count() == 0


def test_unfit_vectors_are_named(spark):
    schema = "vec_id long, v array<float>"
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [0.5] * 3)], schema), "vec_id", "v", parts=2)
    with pytest.raises(ValueError, match="within"):
        compress(spark.createDataFrame([(1, [1e9] * 2)], schema), "vec_id", "v", parts=2)
    assert vector_codes.LARGEST // vector_codes.SCALE == 65536
