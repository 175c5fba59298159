"""Learned operators on held-out rows, and the quality rules against plain counts."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import language_id, language_model, quality_classifier, quality_rules
from spokehouse.llm.quality_rules import judge

WORDS = {"en": "the of and house river walking is that they speak", "fr": "le la et maison rivière être qui nous parlons aujourd", "ru": "и в дом река мы говорим сегодня что они это"}


def _text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_word_probabilities_sum_to_one_and_beat_single_words(make_docs):
    rng = random.Random(1)
    docs = [(i, " ".join(f"{w} {w}s" for w in rng.choices("abcdefgh", k=30))) for i in range(60)]
    model = language_model.fit(make_docs([*docs[:50], (99, None), (98, "")]))
    assert model.train_tokens == 50 * 61 + 2
    # After any word, the known words, the end and one unknown word share all probability.
    vocabulary = sorted({w for _, t in docs for w in t.split()})
    start = model.score([b"a"])["score"][0]
    followers = [w.encode() for w in vocabulary] + [b"", b"unheard-of"]
    whole = sum(10 ** (_next(model, b"a", w)) for w in followers)
    assert whole == pytest.approx(1, abs=1e-6) and start < 0
    scored = make_docs([*docs[50:], (99, None)]).select("doc_id", language_model.score(model, F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    assert all(r.score > r.base_score for r in scored if r.doc_id != 99)
    assert {r.doc_id: r.n_tokens for r in scored}[99] == 1


def _next(model, before, word):
    """Log-probability of a word, or of the end, after another."""
    if not word:
        first = model.score([before])["score"][0]
        return first - _begins(model, before)
    # p(before, word, end) / p(word's own end) leaves p(before) * p(word | before)
    both = model.score([before + b" " + word])["score"][0]
    return both - _begins(model, before) - (model.score([word])["score"][0] - _begins(model, word))


def _begins(model, word):
    """Log-probability that a text begins with a word, from the stored figures."""
    tokens, _ = language_model._tokens([word])
    ids = model.word_ids(tokens[:1])
    own, first = model.figures(ids)[0], model.figures(np.array([model.n_words]))[0]
    alone = max(own[4] - model.word_discounts[min(own[4], 3)], 0) / model.pair_types + model.unseen_share / (model.n_words + 1)
    seen = model.pair_counts(np.array([model.n_words]), ids)[0]
    return np.log10(max(seen - model.pair_discounts[min(seen, 3)], 0) / first[0] + first[1:4] @ model.pair_discounts[1:] / first[0] * alone)


def _plain_scores(corpus, texts):
    """Interpolated modified Kneser-Ney over word pairs, straight from the formula."""
    pairs_of = lambda text: list(itertools.pairwise(["<start>", *(text or "").lower().split(), "<end>"]))
    pairs = collections.Counter(p for text in corpus for p in pairs_of(text))
    before, kinds = collections.defaultdict(list), collections.Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        before[v].append(n)

    def discounts(counts):
        n = [max(sum(c == k for c in counts), 0.5) for k in range(1, 5)]
        return [0, *(min(max(k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]

    of_pairs, of_words = discounts(pairs.values()), discounts(kinds.values())
    left_over = sum(of_words[min(n, 3)] for n in kinds.values()) / len(pairs)

    def probability(v, w):
        alone = max(kinds[w] - of_words[min(kinds[w], 3)], 0) / len(pairs) + left_over / (len(kinds) + 1)
        if not before[v]:
            return alone
        taken = sum(of_pairs[min(n, 3)] for n in before[v])
        return (max(pairs[v, w] - of_pairs[min(pairs[v, w], 3)], 0) + taken * alone) / sum(before[v])

    return [sum(math.log10(probability(v, w)) for v, w in pairs_of(text)) for text in texts]


@pytest.mark.parametrize("bucket_tokens", [8, 1 << 20])
def test_scores_follow_the_formula_in_few_and_in_many_buckets(make_docs, bucket_tokens):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(300)]
    draw = lambda: " ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=rng.randint(0, 60)))
    corpus = [draw() for _ in range(120)] + [None, "", "W1 w2 w1 w2", "same same " * 300]
    asked = [*(draw() for _ in range(30)), *corpus[-4:], "never seen w1", "w1"]
    model = language_model.fit(make_docs(list(enumerate(corpus))), bucket_tokens=bucket_tokens)
    assert (model.buckets_per_file > 1) == (bucket_tokens == 8)
    scored = make_docs(list(enumerate(asked))).select("doc_id", language_model.score(model, F.col("text")).score.alias("s")).collect()
    assert [r.s for r in sorted(scored)] == pytest.approx(_plain_scores(corpus, asked))


def test_languages_and_spans_of_mixed_texts(spark, make_docs):
    rng = random.Random(2)
    rows = [(_text(rng, lang, 40), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("the", None)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = f"{_text(rng, 'en', 30)} {_text(rng, 'fr', 50)}"
    asked = [(i, _text(rng, lang, 25)) for i, lang in enumerate(WORDS)] + [(10, mixed), (11, None), (12, ""), (13, "12 — !?")]
    got = {r.doc_id: r.d for r in make_docs(asked).select("doc_id", language_id.detect(model, F.col("text")).alias("d")).collect()}
    assert [got[i].lang for i in range(3)] == list(WORDS) and [got[i].lang for i in (11, 12, 13)] == ["und"] * 3
    assert got[10].lang == "fr" and [s.lang for s in got[10].spans] == ["en", "fr"] and abs(got[10].spans[0]["last"] - 29) <= 2


@pytest.mark.parametrize("switch", [0.0, 1.5, 50.0])
def test_no_other_path_of_languages_scores_more(switch):
    rng = np.random.default_rng(8)
    for n in range(1, 7):
        scores = rng.normal(scale=2, size=(n, 3))
        worth = lambda path: sum(row[k] for row, k in zip(scores, path, strict=True)) - switch * sum(a != b for a, b in itertools.pairwise(path))
        best = max(map(worth, itertools.product(range(3), repeat=n)))
        assert worth(language_id._path(scores, switch).tolist()) == pytest.approx(best)


def test_quality_scores_of_held_out_texts(make_docs):
    rng = random.Random(3)
    good = lambda: _text(rng, "en", rng.randint(30, 90)).capitalize() + "."
    bad = lambda: " ".join(f"{w}###" for w in _text(rng, "en", 50).split())
    rows = [(i, good() if i % 3 else bad()) for i in range(240)]
    described = make_docs([*rows, (999, None)]).select("doc_id", quality_classifier.describe(F.col("text")).alias("statistics"))
    model = quality_classifier.fit(described.where("doc_id < 180").withColumn("label", (F.col("doc_id") % 3 > 0).cast("int")))
    scored = described.select("doc_id", quality_classifier.score(model, F.col("statistics")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored)
    held = [(r.s >= 0.7) == (r.doc_id % 3 > 0) for r in scored if 180 <= r.doc_id < 240]
    assert sum(held) >= 57
    assert quality_classifier.fit(described.where("false").withColumn("label", F.lit(1))).score(np.zeros((2, quality_classifier.STATISTICS))).tolist() == [1, 1]


def test_quality_weights_solve_ridge_regression_over_all_rows(make_docs):
    rng = random.Random(5)
    rows = [(i, _text(rng, rng.choice(list(WORDS)), rng.randint(0, 40)) + "!" * (i % 7)) for i in range(150)] + [(150, None), (151, "")]
    described = make_docs(rows).select(quality_classifier.describe(F.col("text")).alias("statistics"), (F.col("doc_id") % 7 < 3).cast("int").alias("label")).checkpoint()
    model = quality_classifier.fit(described)
    found = described.collect()
    x, y = np.array([r.statistics for r in found]), np.array([r.label for r in found])
    assert model.mean == pytest.approx(x.mean(axis=0)) and model.scale == pytest.approx(x.std(axis=0) + 1e-3)
    z = model.features(x)
    penalty = np.sqrt(quality_classifier.RIDGE * len(x) + 1e-6) * np.eye(z.shape[1])
    direct = np.linalg.lstsq(np.vstack([z, penalty]), np.concatenate([y, np.zeros(z.shape[1])]), rcond=None)[0]
    assert model.weights == pytest.approx(direct, abs=1e-6)


def test_calibration_is_the_nearest_ascending_sequence():
    rng = np.random.default_rng(6)
    for n in (1, 2, 9, 30):
        values, weights = rng.integers(0, 5, n) / 4, rng.integers(1, 6, n)
        mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
        plain = [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        assert quality_classifier.ascending_fit(values, weights) == pytest.approx(plain)


def test_calibration_never_descends():
    assert quality_classifier.ascending_fit(np.array([0.0, 1.0, 0.0, 1.0]), np.array([1, 1, 3, 1])).tolist() == [0, 0.25, 0.25, 1]


def test_quality_rules_count_as_python_does(make_docs):
    rng = random.Random(4)
    rows = [(i, f"{_text(rng, 'en', 150)}\n{'#' * i} a|b\n \n{'#' * i} a|b") for i in range(6)] + [(10, None), (11, ""), (12, "spam " * 90), (13, "É\tç x"), (14, "#$% " * 80 + _text(rng, "en", 30)), (14, None)]
    got = {(r.doc_id, r.n_words): r for r in judge(make_docs(rows)).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip()]
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        r = got[key, len(words)]
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 50 or 2 * len(twice) > len(words)) and not (r.base_failed and r.kept)


def _histograms(text, lang):
    """Shares of character classes and of the language's common words, counted character by character."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    kinds = [str.isupper, str.isdecimal, lambda c: c in "\t\n\v\f\r ", lambda c: c in quality_rules.MARKS, lambda c: c in quality_rules.SYMBOLS]
    classes = [sum(map(kind, text)) for kind in kinds]
    common = [sum(w.lower() == c for w in words) for c in quality_rules.COMMON_WORDS.get(lang, [])]
    whole = lambda counts, n: np.array([*counts, n - sum(counts)]) / max(n, 1)
    return whole(classes, len(text)), whole(common, len(words)), len(text), len(words)


def _js_distance(p, q):
    middle = (p + q) / 2
    entropy = lambda x: -sum(v * math.log2(v) for v in x if v > 0)
    return math.sqrt(max(0, entropy(middle) - (entropy(p) + entropy(q)) / 2))


def test_distances_and_verdicts_follow_the_histograms(spark):
    rng = random.Random(11)
    usual = lambda lang: " ".join(rng.choice([*quality_rules.COMMON_WORDS[lang], *(f"w{rng.randint(0, 999)}" for _ in range(12))]) for _ in range(rng.randint(40, 160)))
    rows = [(f"{lang}{i}", usual(lang).capitalize() + ".", lang) for lang in ("en", "de") for i in range(12)]
    rows += [("loud", usual("en").upper(), "en"), ("rare", " ".join(f"q{i}" for i in range(150)), "en"), ("else", usual("fr"), "ru"), ("none", usual("es"), None)]
    rows += [("short", "too short", "en"), ("null", None, "de"), ("symbols", " ".join(f"#{i}|" for i in range(130)), "de")]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect()}
    own = {key: (_histograms(text or "", lang), lang if lang in quality_rules.COMMON_WORDS else "other") for key, text, lang in rows}
    passed = [own[key] for key in own if not got[key].base_failed]
    for key, ((classes, common, chars, words), group) in own.items():
        mean = lambda k: np.mean([h[k] for h, g in passed if g == group], axis=0)
        by_class = _js_distance(classes, mean(0)) if chars >= quality_rules.MIN_CLASS_CHARS else None
        by_word = _js_distance(common, mean(1)) if words >= quality_rules.MIN_COMPARED_WORDS and group != "other" else None
        assert got[key].class_distance == pytest.approx(by_class, abs=1e-6) and got[key].word_distance == pytest.approx(by_word, abs=1e-6)
        far = (by_class or 0) > quality_rules.MAX_CLASS_DISTANCE or (by_word or 0) > quality_rules.MAX_WORD_DISTANCE
        assert got[key].kept == (not got[key].base_failed and not far)
    assert not got["loud"].kept and not got["rare"].kept and not got["symbols"].kept and got["else"].kept
