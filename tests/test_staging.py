"""Staging views and the product dimension on rows written by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from spokehouse import jobs
from spokehouse.plans import marts, staging
from spokehouse.sources.raw import SCHEMAS, declared_columns

T = dt.datetime(2024, 5, 1, 12)


@pytest.fixture(scope="module")
def table(spark):
    """A source table from rows that name only some columns; the others are NULL."""

    def make(name, *rows):
        columns = [c for c, _ in declared_columns(name)]
        assert all(set(r) <= set(columns) for r in rows)
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])

    return make


BIKE = dict(
    product_id=1, name="Road  Bike ", product_number="BK-1", color="Red", standard_cost=D("5.5000"), list_price=D("9.0000"), size="52", weight=D("14.10"),
    product_line="R ", **{"class": "H "}, style="U ", product_subcategory_id=2, sell_start_date=T, modified_date=T,
)
SOLD_OUT = BIKE | dict(product_id=2, sell_end_date=T, product_subcategory_id=3)
GIVEN_UP = BIKE | dict(product_id=3, discontinued_date=T, product_subcategory_id=9)
BOLT = dict(product_id=4, name="Bolt", product_number="BO-4", standard_cost=D(0), list_price=D(0), modified_date=T)


def _rows(df):
    return sorted((r.asDict() for r in df.collect()), key=str)


def test_products(table):
    rows = {r["product_id"]: r for r in _rows(staging.stg_product(table("products", BIKE, SOLD_OUT, GIVEN_UP, BOLT)))}
    assert rows[1] == {
        "product_id": 1, "product_name": "Road  Bike ", "product_number": "BK-1", "color": "Red", "standard_cost": D("5.5000"), "list_price": D("9.0000"),
        "size": "52", "weight": D("14.10"), "product_line": "R ", "product_class": "H ", "product_style": "U ", "product_subcategory_id": 2,
        "sell_start_date": T, "sell_end_date": None, "discontinued_date": None, "is_active": True, "source_modified_at": T,
    }
    assert {i: r["is_active"] for i, r in rows.items()} == {1: True, 2: False, 3: False, 4: True}


def test_product_dimension_keeps_products_without_a_category(table):
    subcategories = table("subcategories", dict(product_subcategory_id=2, product_category_id=7, name="Road"), dict(product_subcategory_id=3, product_category_id=8, name="Lost"))
    categories = table("categories", dict(product_category_id=7, name="Bikes"))
    dim = marts.dim_product(table("products", BIKE, SOLD_OUT, GIVEN_UP, BOLT), subcategories, categories)
    got = {r.product_id: (r.subcategory_name, r.product_category_id, r.category_name, r.is_active) for r in dim.collect()}
    assert got == {1: ("Road", 7, "Bikes", True), 2: ("Lost", 8, None, False), 3: (None, None, None, False), 4: (None, None, None, True)}
    assert dim.where("product_id = 1").first().product_key == "c4ca4238a0b923820dcc509a6f75849b"  # MD5 of '1'


@pytest.mark.parametrize(
    ("view", "source", "row", "renamed"),
    [
        ("stg_product_subcategory", "subcategories", dict(product_subcategory_id=1, product_category_id=2, name=" Gloves"), {"subcategory_name": "name"}),
        ("stg_product_category", "categories", dict(product_category_id=2, name="Clothing "), {"category_name": "name"}),
        (
            "stg_sales_territory", "territories",
            dict(territory_id=1, name="France", country_region_code="FR", group_name="Europe ", sales_ytd=D("1.0000"), sales_last_year=D("2.0000"), cost_ytd=D("0.0000")),
            {"territory_name": "name", "region_group": "group_name"},
        ),
        (
            "stg_sales_person", "sales_reps",
            dict(business_entity_id=9, bonus=D("1.0000"), commission_pct=D("1.2000"), sales_ytd=D("3.0000"), sales_last_year=D("4.0000")),
            {"sales_person_id": "business_entity_id"},
        ),
        (
            "stg_sales_order_detail", "order_lines",
            dict(sales_order_id=1, sales_order_detail_id=2, product_id=3, order_qty=-1, unit_price=D("2.0000"), unit_price_discount=D("0.1000"), line_total=D("7.000000"), special_offer_id=5),
            {},
        ),
    ],
)
def test_views_rename_and_keep_all_rows(table, view, source, row, renamed):
    row = row | {"modified_date": T}
    got = getattr(staging, view)(table(source, row, row))
    dropped = {"special_offer_id"}
    expected = {new: row.get(old) for new, old in renamed.items()}
    expected |= {c: row.get(c) for c, _ in declared_columns(source) if c not in {*renamed.values(), *dropped, "modified_date"}}
    assert _rows(got) == [expected | {"source_modified_at": T}] * 2


def test_library_views_and_the_new_member_schema(spark, table, scratch, monkeypatch, tmp_path):
    book = dict(book_id=1, title="T" * 500, genre=" sci-Fi", published_year=0)
    assert _rows(staging.stg_books(table("books", book, book))) == [book | {"author": None}] * 2
    member = dict(member_id=1, full_name=" A  B", joined_at=dt.date(2024, 1, 1), membership_tier="standard ")
    members = table("members", member, dict(member_id=2, full_name="C", joined_at=dt.date(2024, 1, 2)))
    assert _rows(staging.stg_members(members))[0] == member
    members.write.parquet(f"{tmp_path}/members.parquet")
    monkeypatch.setattr(jobs, "warehouse_for", lambda *_: scratch)
    got = jobs.evolve_member_schema(spark, str(tmp_path))
    assert got.columns == ["member_id", "member_name", "joined_at", "membership_tier", "is_active"]
    assert sorted(map(tuple, got.collect())) == [(1, " A  B", dt.date(2024, 1, 1), "standard ", True), (2, "C", dt.date(2024, 1, 2), None, True)]


def test_truncated_and_dropped_tables(spark, table, scratch, monkeypatch, tmp_path):
    table("books", dict(book_id=1, title="a"), dict(book_id=2, title="b")).write.parquet(f"{tmp_path}/books.parquet")
    monkeypatch.setattr(jobs, "warehouse_for", lambda *_: scratch)
    for _ in range(2):
        assert [tuple(r) for r in jobs.truncate_drop(spark, str(tmp_path)).collect()] == [("created", 2, True), ("truncated", 0, True), ("dropped", 0, False)]


def test_calendar_covers_all_years_with_an_order(table):
    at = lambda *day: dt.datetime(*day, 23, 59)
    orders = table("order_headers", dict(order_date=at(2023, 12, 31), due_date=at(2024, 1, 9)), dict(order_date=at(2024, 2, 29), ship_date=at(2025, 1, 1)), {})
    days = marts.order_calendar(orders).orderBy("date_actual").collect()
    assert [d.date_actual for d in days] == [dt.date(2023, 1, 1) + dt.timedelta(k) for k in range(365 + 366 + 365)]
    leap = next(d for d in days if d.date_actual == dt.date(2024, 2, 29))
    assert (leap.year, leap.quarter, leap.month, leap.month_name.strip(), leap.day_of_month, leap.day_of_week, leap.iso_week) == (2024, 1, 2, "February", 29, 4, 9)
    assert leap.is_month_end and not leap.is_weekend and not leap.is_quarter_start
    assert len({d.date_key for d in days}) == len(days)
    assert marts.order_calendar(table("order_headers", {})).count() == 0 == marts.order_calendar(table("order_headers")).count()
