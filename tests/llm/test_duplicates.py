"""Near duplicates, repeated passages and benchmark passages against plain Python versions."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from spokehouse.llm.components import connected_components
from spokehouse.llm.decontamination import find_items
from spokehouse.llm.line_dedup import remove_repeated_passages
from spokehouse.llm.simhash import _variants, near_duplicates

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (903, "One"), (None, "no id here at all"), (904, "ünï çødé " * 40)]


def _roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def _simhash(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(make_docs):
    rng = random.Random(5)
    rows = list(ODD[:5])
    for group in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)]
        for copy in range(8):
            words = list(words)
            words[rng.randrange(120)] = f"w{copy}"
            rows.append((group * 20 + copy, " ".join(words)))
    prints = [_simhash(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert any((prints[i] ^ prints[j]).bit_count() == 3 for i, j in links)
    root = _roots(len(rows), links)
    want = sorted((r[0], prints[k], min(rows[m][0] for m in range(len(rows)) if root[m] == root[k])) for k, r in enumerate(rows))
    got = near_duplicates(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_fingerprints_within_the_distance_meet(max_bits):
    """Also where all differing bits lie in one left-out block."""
    from spokehouse.llm.simhash import _links

    import numpy as np

    rng = random.Random(max_bits)
    pairs = []
    for bits in [*([range(d)] for d in range(1, 6)), *([rng.sample(range(64), d)] for d in range(1, 6) for _ in range(20))]:
        a = rng.getrandbits(64)
        b = a
        for k in bits[0]:
            b ^= 1 << k
        pairs.append((a, b))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    for a, b in pairs:
        rows = [(block, signed((x ^ flip) & keep & (1 << 64) - 1), signed(x)) for x in (a, b) for block, flip, keep in _variants(max_bits)]
        linked = len(_links(*(np.array(c, np.int64) for c in zip(*rows)), max_bits)[0]) > 0
        assert linked == (0 < (a ^ b).bit_count() <= max_bits)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(3, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 700)}


def test_repeated_passages_stay_once(make_docs):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc \nd\ny"), (3, "a\nb"), (4, "e\ne\ne\ne\ne"), (5, "a\nb\nc\nd"), *ODD]
    got = remove_repeated_passages(make_docs(rows))
    assert got.columns == [*make_docs(rows).columns, "removed_lines"]
    texts = {r.doc_id: (r.text, r.removed_lines) for r in got.collect()}
    assert texts[1] == ("a\nb\nc\nd", 0)
    assert texts[2] == ("x\ny", 4)
    assert texts[3] == ("a\nb", 0)
    assert texts[4] == ("e", 4)
    assert texts[5] == ("", 4)
    assert texts[900] == (None, 0) and texts[902] == (" \n\t", 0)
    assert got.count() == len(rows)


def test_removed_lines_equal_a_plain_scan(make_docs):
    rng = random.Random(12)
    line = lambda: rng.choice(["a", "b", "c ", "\td", "e", "", " ", "é"])
    rows = [(i, "\n".join(line() for _ in range(rng.randint(0, 25)))) for i in range(40)]
    seen, want = set(), {}
    for i, text in rows:
        lines = text.split("\n")
        shown = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for at in zip(shown, shown[1:], shown[2:]):
            window = tuple(lines[k].strip() for k in at)
            if window in seen:
                gone |= set(range(at[0], at[2] + 1))
            seen.add(window)
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_passages(make_docs(rows)).collect()} == want
    assert any(n for _, n in want.values())


def test_benchmark_passages_equal_a_window_scan(spark, make_docs):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "an", "to", "be", "Or", "x1", "é"])
    items = [(str(i), " ".join(word() for _ in range(n))) for i, n in enumerate([14, 10, 12, 3, 1, 0, 11])] + [("9", None), (None, "q r s"), ("0", "Z9 z9!")]
    rows = [(i, " ".join(word() for _ in range(60)) + ", " + rng.choice(items)[1].upper() if i % 2 else "nothing much") for i in range(7) if i != 5] + ODD
    rows.append((50, "before " + items[0][1] + ". " + items[0][1] + " q R s"))

    def words(text):
        return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "")).lower().split()

    want = []
    for key, text in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            for s in range(len(w) - n + 1) if n else ():
                for i in range(len(own) - n + 1):
                    if own[i : i + n] == w[s : s + n]:
                        hit.update(range(i, i + n))
                        found.add(item)
        want.append((str(key), len(own), len(hit), sorted(found - {None})))
    got = find_items(make_docs(rows), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got.collect()) == sorted(want)


def test_empty_tables(spark, make_docs):
    none = make_docs([(1, "a")]).where("doc_id = 2")
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    items = spark.createDataFrame([], "item_id string, text string")
    assert find_items(none, items).count() == 0
    assert find_items(make_docs([(1, "a")]), items).agg(F.sum("n_hit")).first()[0] == 0
