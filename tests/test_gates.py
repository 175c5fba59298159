"""Publishing behind tests: what fails or depends on a failure keeps its previous version."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spokehouse.plans import gates, loads, star
from spokehouse.plans.gates import Relation, publish_tested
from spokehouse.plans.loads import Check
from spokehouse.sources.raw import Sources


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, os.path.join(data_root, "sf0.001"))


def test_failures_stop_what_depends_on_them(spark, scratch):
    def relations(rows):
        table = lambda name: lambda _: {name: spark.createDataFrame(rows[name], "id int")}
        unique = lambda name: (Check(f"unique_{name}", "unique", name, ("id",)), Check(f"not_null_{name}", "not_null", name, ("id",)))
        both = lambda t: {"both": t["a"].union(t["b"]), "n": t["a"].groupBy().count()}
        return [
            Relation("later", lambda t: {"later": t["both"]}, needs=("both",)),
            Relation("a", table("a"), unique("a")),
            Relation("b", table("b"), unique("b")),
            Relation("alone", lambda t: {"alone": t["a"]}, needs=("a",)),
            Relation("both", both, needs=("a", "b")),
        ]

    def run(rows):
        return {r.relation: (r.failures, r.status) for r in publish_tested(scratch, relations(rows), {}).collect()}

    assert set(run({"a": [(1,)], "b": [(2,)]}).values()) == {(0, "published")}
    assert run({"a": [(3,)], "b": [(4,), (4,), (None,)]}) == {
        "later": (0, "skipped"), "a": (0, "published"), "b": (2, "failed"), "alone": (0, "published"), "both": (0, "skipped"),
    }
    held = {name: sorted(r[0] for r in scratch.read(name).collect()) for name in ("a", "b", "alone", "both", "later")}
    assert held == {"a": [3], "b": [2], "alone": [3], "both": [1, 2], "later": [1, 2]}
    assert [tuple(r) for r in loads.saved_failures(scratch, "unique_b", "b_failing_rows").collect()] == [(4, 2)]
    with pytest.raises(ValueError, match="wait"):
        publish_tested(scratch, [Relation("x", lambda t: {}, needs=("y",))], {})


def test_star_behind_its_tests(spark, src, scratch):
    got = {r.relation: (r.failures, r.status) for r in gates.gated_star_publish(src, scratch, {}).collect()}
    assert set(got.values()) == {(0, "published")} and len(got) == 7
    cards = {name: scratch.current_path(name, "dashboard") for name in ("revenue_by_month", "top_products", "region_by_category", "revenue_by_customer_type")}
    fact = scratch.current_path("fact_sales")
    got = {r.relation: (r.failures, r.status) for r in gates.gated_star_publish(src, scratch).collect()}
    # the sources hold quantities of 0 and below, so the fact fails
    assert got["fact_sales"][1] == "failed" and got["dashboard"] == (0, "skipped") and got["dim_date"] == (0, "published")
    assert scratch.current_path("fact_sales") == fact
    assert cards == {name: scratch.current_path(name, "dashboard") for name in cards}
    bad = loads.saved_failures(scratch, "order_qty_positive", "fact_sales_failing_rows")
    assert bad.count() > 0 and bad.where("order_qty > 0").isEmpty()


def test_cards_of_a_date_range_read_only_its_months(spark, src, scratch):
    gates.gated_star_publish(src, scratch, {})
    names = ["fact_sales", "dim_date", "dim_customer", "dim_product", "dim_sales_territory", "dim_sales_person"]
    stored = star.Star.from_tables({n: scratch.read(n) for n in names})
    days = (dt.date(2024, 2, 10), dt.date(2024, 4, 1))
    plain = star.dashboard_cards(star.Star.from_sources(src), days)
    for name, card in star.dashboard_cards(stored, days).items():
        plan = card._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(order_month" in plan, name
        assert sorted(card.collect(), key=str) == sorted(plain[name].collect(), key=str)
    months = stored.query(["order_month"], [star.LINE_COUNT], date_range=days).select("order_month").distinct()
    assert {str(r[0]) for r in months.collect()} == {"2024-02-01", "2024-03-01"}


def test_library_tests_count_failing_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    odd = Sources(spark, folder)
    got = {(r.relation, r.column_name, r.test): (r.failures, r.status) for r in loads.library_build(spark, folder, scratch).collect()}
    assert len(got) == 14
    repeated = odd.loans.groupBy("loan_id").count().where("count > 1").count()
    unknown = {c: odd.loans.join(t, c, "left_anti").count() for c, t in (("book_id", odd.books), ("member_id", odd.members))}
    assert got["stg_loans", "loan_id", "unique"] == (repeated, "fail" if repeated else "pass")
    assert {c: got["stg_loans", c, "relationships"][0] for c in unknown} == unknown and max(unknown.values()) > 0
    assert got["book_popularity", "book_id", "unique"] == (0, "pass")
    assert scratch.read("member_activity").count() == odd.members.count()
    assert loads.saved_failures(scratch, "relationships_stg_loans_book_id", "library_failures").where(F.col("loan_id").isNull()).isEmpty()
