"""Quality rules for whole texts, in Spark expressions only.

Plain counts reject texts that are short or repeat themselves. The others are compared with
what their language looks like: how letters, digits, marks and symbols are shared out, and how
often its commonest words occur. The Jensen-Shannon distance of both histograms from the
language's own ones decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The commonest words of some languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "que", "du"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
OTHER = "other"  # all other languages together, and texts without one

SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?'\"()-"
N_CLASSES = 6  # upper case, digits, white space, marks, symbols, and all else

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distances over these reject. Histograms of fewer characters or words say too little and reject nothing.
MAX_CLASS_DISTANCE = 0.25
MIN_CLASS_CHARS = 200
MAX_WORD_DISTANCE = 0.24
MIN_COMPARED_WORDS = 100


def _repeated_words() -> Column:
    """Words in three-word windows that the text has twice or more. Reads the array columns words and triples."""
    placed = F.array_sort(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Equal windows lie side by side now, so each is compared with its neighbours.
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    pairs = F.arrays_zip(placed.alias("own"), F.concat(none, placed).alias("before"), F.slice(placed, 2, F.size("triples")).alias("after"))
    twice = F.filter(pairs, lambda x: x.own.isNotNull() & (F.coalesce(x.own.h == x.before.h, F.lit(False)) | F.coalesce(x.own.h == x.after.h, F.lit(False))))
    at = F.array_sort(F.transform(twice, lambda x: x.own.i))
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, i: F.struct((s.n + i + 3 - F.greatest(i, s.upto)).alias("n"), (i + 3).alias("upto")),
        lambda s: s.n,
    )
    return F.when(F.size(F.array_distinct("triples")) < F.size("triples"), covered).otherwise(0)


def _count(text: Column, part: str) -> Column:
    """How often a text has a part, by how much shorter it is without."""
    return F.floor((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part.encode()))


def _common_words(language: Column, padded: Column) -> Column:
    """How often the text has each common word of its language, and all its other words. Spaces around each word are its own."""

    def count(word: str) -> Column:
        return _count(padded, f" {word} ")

    return reduce(lambda other, item: F.when(language == item[0], F.array(*map(count, item[1]))).otherwise(other), COMMON_WORDS.items(), F.array().cast("array<bigint>"))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) of two histograms of counts; NULL if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    share = F.zip_with(F.transform(p, lambda v: v / total(p)), F.transform(q, lambda v: v / total(q)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    divergence = F.aggregate(share, F.lit(0.0), lambda s, x: s + (part(x.a, x.b) + part(x.b, x.a)) / 2)
    return F.when((total(p) > 0) & (total(q) > 0), F.sqrt(F.greatest(divergence, F.lit(0.0))))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and verdict per document, one row per input row, repeated or not.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance,
    base_failed and kept; other columns are neither read nor returned. Words are what ASCII white space parts. A
    NULL text has none, so it fails. A distance is NULL where the text or its language has nothing to compare;
    texts of languages without a list of common words are compared by character classes alone.
    """
    language = F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise(OTHER)
    read = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), language.alias("language"))
    read = read.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    triple = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    read = read.select(
        "key",
        "language",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.lower(F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" "))).alias("padded"),
        lines.alias("lines"),
        F.transform(F.slice("words", 1, F.greatest(F.lit(0), F.size("words") - 2)), triple).alias("triples"),
    )
    many = lambda characters: sum((_count(F.col("text"), c) for c in characters), F.lit(0).cast("long"))
    rare = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    classes = [rare(r"\p{Lu}"), rare(r"\p{Nd}"), F.length("text") - F.col("word_chars"), many(MARKS), many(SYMBOLS)]
    counted = read.select(
        "key",
        "language",
        "n_words",
        "word_chars",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().cast("long").alias("n_repeat_words"),
        F.length("text").cast("long").alias("chars"),
        F.array(*classes).alias("classes"),
        _common_words(F.col("language"), F.col("padded")).alias("common"),
    )
    rest = lambda counts, total: F.concat(counts, F.array(F.greatest(F.lit(0), total - F.aggregate(counts, F.lit(0).cast("long"), lambda s, v: s + v)).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.select("*", F.element_at("classes", N_CLASSES - 1).alias("n_symbols"), failed.alias("base_failed")).withColumn("classes", rest("classes", F.col("chars"))).withColumn("common", rest("common", F.col("n_words"))).checkpoint()

    def mean(column: str, size: int) -> Column:
        """Sums over texts of their shares, so that each text weighs alike."""
        return F.array(*(F.sum(F.get(column, F.lit(k)) / F.aggregate(column, F.lit(0.0), lambda s, v: s + v)) for k in range(size)))

    n_common = 1 + max(map(len, COMMON_WORDS.values()))
    own = counted.where("not base_failed").groupBy("language").agg(mean("classes", N_CLASSES).alias("usual_classes"), mean("common", n_common).alias("usual_common"))
    compared = counted.join(F.broadcast(own), "language", "left")  # a row per language of COMMON_WORDS and one for OTHER at most
    compared = compared.withColumns({
        "class_distance": F.when(F.col("chars") >= MIN_CLASS_CHARS, _distance(F.col("classes"), F.col("usual_classes"))),
        "word_distance": F.when((F.col("n_words") >= MIN_COMPARED_WORDS) & (F.col("language") != OTHER), _distance(F.col("common"), F.col("usual_common"))),
    })
    far = F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False)) | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))
    return compared.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", (~F.col("base_failed") & ~far).alias("kept"))
