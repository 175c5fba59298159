"""What goes together: books by common borrowers, products by common orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numeric import dec
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ranking import top_k_per_group
from spokehouse.operators.versions import current_lines


MILLION = 1_000_000

# How many neighbours of borrowed books one task adds up, in about half a gigabyte of memory.
PAIRS_PER_TASK = 2 * MILLION


def book_recommendations(books: DataFrame, members: DataFrame, loans: DataFrame, neighbours: int = 50, k: int = 10) -> DataFrame:
    """For each member the ``k`` books that are most like those they have borrowed and that they haven't.

    Two books are alike by the members who borrowed both, over the geometric mean of each one's borrowers. A book passes
    its likeness on only to its nearest ``neighbours``.
    """
    borrowed = (
        loans.select("member_id", "book_id").distinct().join(books.select("book_id"), "book_id", "left_semi").join(members.select("member_id"), "member_id", "left_semi").checkpoint()
    )
    readers = borrowed.groupBy("book_id").agg(F.count(F.lit(1)).alias("readers"))
    other = borrowed.select("member_id", F.col("book_id").alias("other_id"))
    # each pair is counted once and then read both ways
    pairs = borrowed.join(other, "member_id").where("book_id < other_id").groupBy("book_id", "other_id").agg(F.count(F.lit(1)).alias("both"))
    counted = pairs.join(readers, "book_id").join(readers.select(F.col("book_id").alias("other_id"), F.col("readers").alias("other_readers")), "other_id")
    # in millionths, as whole numbers: wide decimals take about twice the room in every table of pairs from here on
    alike = ((F.col("both") / F.sqrt(F.col("readers") * F.col("other_readers"))).cast(dec(18, 6)) * MILLION).cast("long")
    one_way = counted.select("book_id", "other_id", alike.alias("similarity")).checkpoint()
    both_ways = one_way.unionByName(one_way.select(F.col("other_id").alias("book_id"), F.col("book_id").alias("other_id"), "similarity"))
    near = top_k_per_group(both_ways, ["book_id"], [F.col("similarity").desc(), F.col("other_id").asc()], neighbours)
    # a book's list ends with the book itself, without a likeness, which tells members that they have had it
    itself = F.struct(F.col("book_id").alias("other_id"), F.lit(None).cast("long").alias("similarity"))
    lists = near.groupBy("book_id").agg(F.collect_list(F.struct("other_id", "similarity")).alias("near")).select("book_id", F.array_append("near", itself).alias("near"))
    # Whole lists go to the members and are opened there: all later steps need no more than a member's own rows.
    # Opened lists are many times as long, so their number decides how many tasks there are.
    tasks = 1 + borrowed.count() * neighbours // PAIRS_PER_TASK
    offered = borrowed.join(lists, "book_id").select("member_id", "near").repartition(tasks, "member_id").select("member_id", F.inline("near"))
    scores = offered.groupBy("member_id", F.col("other_id").alias("book_id")).agg(F.sum("similarity").alias("score"), F.count_if(F.col("similarity").isNull()).alias("_had"))
    new = scores.where("_had = 0")
    return top_k_per_group(new, ["member_id"], [F.col("score").desc(), F.col("book_id").asc()], k).select(
        "member_id", "rank", "book_id", (F.col("score").cast(dec(20, 0)) / MILLION).cast(dec(38, 6)).alias("score")
    )


def _one_more(sets: DataFrame) -> DataFrame:
    """Each set with each of the products in ``rest`` added, which leaves those after it."""
    added = sets.select("product_ids", "rest", F.posexplode("rest").alias("_at", "_next"))
    return added.select(F.array_append("product_ids", F.col("_next")).alias("product_ids"), F.expr("slice(rest, _at + 2, size(rest))").alias("rest"))


def product_bundles(order_lines: DataFrame, per_thousand: int = 2) -> DataFrame:
    """Every set of two or more products that at least ``per_thousand`` of 1,000 orders hold.

    Sets grow by one product at a time, in ascending order, and only those that are held often enough grow on: a larger
    set is never held more often than the sets in it. Each order is followed by itself, so only counts are shuffled.
    ``lift`` is how many times more often the set is bought than if its products had nothing to do with each other.
    """
    baskets = current_lines(order_lines).groupBy("sales_order_id").agg(F.collect_set("product_id").alias("items")).select("items").checkpoint()
    n = baskets.count()
    often = F.col("order_count") * 1000 >= per_thousand * n
    # a product that so many orders hold is one of a few hundred: there are at most 1000 / per_thousand per product in a mean order
    alone = dict(baskets.select(F.explode("items")).groupBy("col").agg(F.count(F.lit(1)).alias("order_count")).where(often).collect())
    items = F.array_sort(F.filter("items", lambda p: p.isin(*alone)))
    # the products of a set, and those of the order that may still join it
    grown = _one_more(baskets.select(F.array().cast("array<int>").alias("product_ids"), items.alias("rest")).where(F.size("rest") > 1))
    found = baskets.sparkSession.createDataFrame([], "product_ids array<int>, order_count bigint")
    while True:
        grown = _one_more(grown)
        sets = grown.groupBy("product_ids").agg(F.count(F.lit(1)).alias("order_count")).where(often).checkpoint()
        if sets.isEmpty():
            break
        found = found.unionByName(sets)
        grown = grown.where(F.size("rest") > 0).join(broadcast_if_small(sets.select("product_ids")), "product_ids", "left_semi")
    support = F.col("order_count") / F.lit(n)
    shares = F.create_map(*(F.lit(x) for p, count in alone.items() for x in (p, count / n))).cast("map<int, double>")
    by_chance = F.aggregate("product_ids", F.lit(1.0), lambda all_, p: all_ * shares[p])
    return found.select("product_ids", F.size("product_ids").alias("bundle_size"), "order_count", support.alias("support"), (support / by_chance).alias("lift"))
