"""Remove passages of three lines or more that an earlier place in the collection has already.

Every three consecutive lines with something on them are a window. A window found in several
places stays in the first, by document id and line; all lines that later finds cover are removed.
Windows are equal if two independent 64-bit hashes of them are, so that even among trillions no text
goes for a chance match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.skew import join_fresh, row_hash

WINDOW_LINES = 3
REMOVED = "removed_lines"


def _windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (row, key, window, check, start, end) with the lines from start to end, counted from 0."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), F.trim(F.regexp_replace(line, r"[\t\x0B\f\r]", " ")).alias("line")))
    shown = F.transform(F.filter(lines, lambda x: x.line != ""), lambda x: F.struct(x.i.alias("i"), F.xxhash64(x.line).alias("h"), F.xxhash64(F.lit(1), x.line).alias("g")))
    held = docs.select(row_hash(F.col(key), F.col(text)).alias("row"), F.col(key).alias("key"), shown.alias("shown")).where(F.size("shown") >= WINDOW_LINES)
    starts = F.slice("shown", 1, F.size("shown") - (WINDOW_LINES - 1))

    def window(first, k):
        last = [F.get("shown", k + d) for d in range(1, WINDOW_LINES)]
        window, check = (F.xxhash64(first[h], *(x[h] for x in last)) for h in "hg")
        return F.struct(window.alias("window"), check.alias("check"), first.i.alias("start"), last[-1].i.alias("end"))

    return held.select("row", "key", F.explode(F.transform(starts, window)).alias("w")).select("row", "key", "w.*")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated passages, and ``removed_lines``, how many lines each has lost.

    Lines are equal if they are so without white space at their ends; blank lines inside a removed passage go
    with it. A passage that overlaps its own repeat counts as one, too: of five equal lines one is left. Texts of fewer than three visible lines, NULL and empty ones stay as they are. A document all of
    whose lines are removed keeps an empty text. Rows that repeat an id and its text count as one document and
    keep the same lines. All columns are returned; one that is named ``removed_lines`` is replaced.
    """
    windows = _windows(docs, key, text).checkpoint()
    place = F.struct("key", "row", "start")
    firsts = windows.groupBy("window", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = join_fresh(windows, firsts.select("window", F.col("check").alias("same"), "first"), "window").where((F.col("check") == F.col("same")) & (place > F.col("first")))
    cuts = later.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    doc = docs.select(F.struct("*").alias("doc"), row_hash(F.col(key), F.col(text)).alias("row"))
    found = join_fresh(doc, cuts, "row", "left").select("doc", "cuts", F.when(F.col("cuts").isNotNull(), F.split(F.col("doc")[text], "\n")).alias("lines"))

    def between(k):
        """The lines between a cut and the next. Both ends of the cuts, sorted, ascend."""
        start = F.when(k == 0, 0).otherwise(F.get("cuts", k - 1)["end"] + 1)
        end = F.coalesce(F.get("cuts", k)["start"], F.size("lines"))
        return F.slice("lines", start + 1, F.greatest(F.lit(0), end - start))

    kept = F.when(F.col("cuts").isNotNull(), F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts")), between)))
    found = found.select("doc", "lines", kept.alias("kept"))
    columns = [F.coalesce(F.array_join("kept", "\n"), F.col("doc")[text]).alias(text) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != REMOVED]
    return found.select(*columns, F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias(REMOVED))
