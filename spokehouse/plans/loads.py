"""Pipelines that write the warehouse: raw loads, the star build, incremental and history loads, checks.

Every write goes through ``Warehouse``: new data lands in a fresh version folder
and the table is repointed only after the write (and, where declared, its key
check) succeeded, so a stopped run never leaves a half-written table behind and
re-running a load gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.codes import REGION_GROUPS
from spokehouse.functions.keys import ROW_HASHES, row_hashes
from spokehouse.operators.checks import ROW_KINDS, failing_rows, row_failure
from spokehouse.operators.ranking import with_neighbors
from spokehouse.operators.versions import current_headers, current_lines
from spokehouse.plans import marts, staging
from spokehouse.sources.parts import PartedTable, part_value
from spokehouse.sources.raw import LIBRARY_SCHEMAS, SALES_KEYS, SALES_SCHEMAS, Sources, declared_columns
from spokehouse.sources.warehouse import Warehouse


def _key_stats(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """rows_read, duplicate_keys (distinct non-NULL keys in 2+ rows) and null_keys in one grouped pass."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
    )


def bronze_full_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Reload the nine sales tables into the raw layer with declared schemas and a key check.

    The key check reads only the key columns of each source (a narrow columnar
    scan). A table with clean keys is written to a new version and published
    once the write has succeeded; a table with repeated or NULL keys is not
    written at all, and its previous copy stays.
    """
    src = Sources(spark, source_dir)
    report = []
    for name in SALES_SCHEMAS:
        df = src.table(name).select(*[F.col(c).cast(t) for c, t in declared_columns(name)])
        stats = _key_stats(df.select(*SALES_KEYS[name]), SALES_KEYS[name]).first()
        failed = (stats["duplicate_keys"] + stats["null_keys"]) > 0
        if not failed:
            version = warehouse.stage(df, name, "raw")
            warehouse.publish(name, version, "raw")
        report.append(
            (name, stats["rows_read"], stats["duplicate_keys"], stats["null_keys"], 0 if failed else stats["rows_read"], "failed" if failed else "loaded")
        )
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, duplicate_keys bigint, null_keys bigint, rows_written bigint, status string"
    )


def library_seed_load(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load books, members and loans into the raw layer with fixed types; values are kept exactly."""
    src = Sources(spark, source_dir)
    report = []
    for name in LIBRARY_SCHEMAS:
        typed = src.table(name).select(*[F.col(c).cast(t) for c, t in declared_columns(name)])
        written = warehouse.write(typed, name, "raw")
        report.append((name, written.count()))
    return spark.createDataFrame(report, "table_name string, rows_written bigint")


# The library's tests: keys are unique and present, and loans refer to books and members that exist.
_LIBRARY_KEYS = {"stg_books": "book_id", "stg_members": "member_id", "stg_loans": "loan_id", "book_popularity": "book_id", "member_activity": "member_id"}
_LOAN_PARENTS = {"book_id": "stg_books", "member_id": "stg_members"}


def library_build(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """The library's warehouse from raw tables to marts, and what its tests find: one row per test.

    Failing tests stop nothing. Their rows are saved in ``quality.library_failures``.
    """
    library_seed_load(spark, source_dir, warehouse)
    books, members, loans = (warehouse.read(name, "raw") for name in ("books", "members", "loans"))
    tables = {"stg_books": staging.stg_books(books), "stg_members": staging.stg_members(members), "stg_loans": staging.stg_loans(loans)}
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    tables["book_popularity"] = warehouse.write(marts.book_popularity(books, loans), "book_popularity")
    tables["member_activity"] = warehouse.write(marts.member_activity(members, loans), "member_activity")
    tests = [(table, key, kind, None) for table, key in _LIBRARY_KEYS.items() for kind in ("unique", "not_null")]
    tests += [("stg_loans", key, kind, (parent, key)) for key, parent in _LOAN_PARENTS.items() for kind in ("not_null", "relationships")]
    checks = [Check(f"{kind}_{table}_{column}", kind, table, (column,), argument) for table, column, kind, argument in tests]
    found = run_checks(warehouse, tables, checks, "library_failures")
    rows = [(table, column, kind, failures, status) for (table, column, kind, _), (_, failures, status) in zip(tests, found, strict=True)]
    return spark.createDataFrame(rows, "relation string, column_name string, test string, failures bigint, status string")


@dataclass(frozen=True)
class Check:
    """One declared data check: see ``operators.checks.failing_rows`` for the kinds.

    ``blocking`` checks stop the relations that depend on the checked one.
    """

    check_name: str
    kind: str
    table: str
    columns: tuple[str, ...]
    argument: object = None
    blocking: bool = True


# How failing rows are written as JSON and read again.
_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _as_json(row: Column, df: DataFrame) -> Column:
    """A row of ``df`` as text, with the types to read it back."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return F.struct(F.to_json(row, _JSON_OPTIONS).alias("failing_row"), F.lit(types).alias("row_type")).alias("failing_row")


def saved_failures(warehouse: Warehouse, check_name: str, table_name: str = "check_failures", layer: str = "quality") -> DataFrame | None:
    """The rows that failed a check when it last ran, with the columns it returned; None if there were none."""
    rows = warehouse.read(table_name, layer).where(F.col("check_name") == check_name)
    first = rows.select("row_type").first()
    return first and rows.select(F.from_json("failing_row", first[0], _JSON_OPTIONS).alias("r")).select("r.*")


def run_checks(
    warehouse: Warehouse, tables: dict[str, DataFrame], checks: list[Check], table_name: str, layer: str = "quality"
) -> list[tuple[str, int, str]]:
    """Run checks and save their failing rows; return (name, failures, status) per check.

    All checks of one call write together: each failing row is kept whole as a
    JSON object, NULL fields included, under its check's name, and the rows land
    in one table with a folder per check, so a list of checks costs one write
    job, not one per check. Row-level checks on the same table share one scan of
    it. Failure counts are read back from that table; ``saved_failures`` gives
    one check's rows with their columns.
    """
    names = [c.check_name for c in checks]
    if len(set(names)) != len(names):
        raise ValueError("check names must be unique")
    if not checks:
        return []
    parts = []
    row_level: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_KINDS:
            row_level.setdefault(c.table, []).append(c)
            continue
        failing = failing_rows(c.kind, tables, c.table, list(c.columns), c.argument)
        parts.append(failing.select(F.lit(c.check_name).alias("check_name"), _as_json(F.struct(*failing.columns), failing)))
    for table, listed in row_level.items():
        # one scan per table: each row carries the names of the row checks it fails
        df = tables[table]
        failed = F.array(*[F.when(row_failure(c.kind, list(c.columns), c.argument), F.lit(c.check_name)) for c in listed])
        tagged = df.select(F.struct(*df.columns).alias("_row"), F.explode(F.filter(failed, lambda n: n.isNotNull())).alias("check_name"))
        parts.append(tagged.select("check_name", _as_json(F.col("_row"), df)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    saved = warehouse.write(union.select("check_name", "failing_row.*"), table_name, layer, ["check_name"])
    found = dict(saved.groupBy("check_name").count().collect())
    return [(n, int(found.get(n, 0)), "pass" if found.get(n, 0) == 0 else "fail") for n in names]


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check], warehouse: Warehouse) -> DataFrame:
    """Failures per listed check; failing rows are saved in ``quality.check_failures`` under each check's name."""
    rows = run_checks(warehouse, tables, checks, "check_failures")
    return spark.createDataFrame(rows, "check_name string, failures bigint, status string")


# The checks declared on the sales sources and their staging views.
SOURCE_CHECKS = [
    Check("unique_order_headers_sales_order_id", "unique", "order_headers", ("sales_order_id",), blocking=False),
    Check("not_null_order_headers_customer_id", "not_null", "order_headers", ("customer_id",)),
    Check("unique_order_lines_grain", "unique_combination", "order_lines", ("sales_order_id", "sales_order_detail_id"), blocking=False),
    Check("not_null_customer_accounts_territory_id", "not_null", "customer_accounts", ("territory_id",), blocking=False),
    Check("accepted_territories_group_name", "accepted_values", "territories", ("group_name",), list(REGION_GROUPS), blocking=False),
    Check("relationships_order_lines_product_id", "relationships", "order_lines", ("product_id",), ("products", "product_id"), blocking=False),
    Check("expression_order_lines_order_qty_positive", "expression", "order_lines", (), "order_qty > 0", blocking=False),
    Check("expression_order_lines_unit_price_not_negative", "expression", "order_lines", (), "unit_price >= 0", blocking=False),
    Check("expression_sales_reps_commission_pct_range", "expression", "sales_reps", (), "commission_pct BETWEEN 0 AND 1", blocking=False),
    Check("expression_products_price_above_cost", "expression", "products", (), "list_price >= standard_cost", blocking=False),
    Check("expression_order_headers_ship_after_order", "expression", "order_headers", (), "ship_date >= order_date", blocking=False),
    Check("not_empty_people_first_name", "not_empty_string", "people", ("first_name",), blocking=False),
    Check("order_total_matches_lines", "order_total_matches_lines", "order_headers", ("order_lines",), 0.01, blocking=False),
]


def default_checks() -> list[Check]:
    return list(SOURCE_CHECKS)


# Tests run after each gold relation; failures are stored and block dependents.
GOLD_CHECKS = {
    "dim_date": [Check("unique_dim_date_date_key", "unique", "dim_date", ("date_key",))],
    "dim_customer": [
        Check("unique_dim_customer_customer_key", "unique", "dim_customer", ("customer_key",)),
        Check("not_null_dim_customer_customer_key", "not_null", "dim_customer", ("customer_key",)),
    ],
    "dim_product": [Check("unique_dim_product_product_key", "unique", "dim_product", ("product_key",))],
    "dim_sales_territory": [Check("unique_dim_sales_territory_territory_key", "unique", "dim_sales_territory", ("territory_key",))],
    "dim_sales_person": [Check("unique_dim_sales_person_sales_person_key", "unique", "dim_sales_person", ("sales_person_key",))],
    "fact_sales": [
        Check("unique_fact_sales_sales_order_detail_id", "unique", "fact_sales", ("sales_order_detail_id",)),
        Check("not_null_fact_sales_date_key", "not_null", "fact_sales", ("date_key",)),
        Check("relationships_fact_sales_product_key", "relationships", "fact_sales", ("product_key",), ("dim_product", "product_key"), blocking=False),
        Check("relationships_fact_sales_customer_key", "relationships", "fact_sales", ("customer_key",), ("dim_customer", "customer_key"), blocking=False),
        Check("fact_subtotal", "fact_subtotal", "order_headers", ("fact_sales",), 0.01, blocking=False),
    ],
}


def _count_all(frames: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Row counts of several frames in a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("relation"), "n") for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = dict(union.collect())
    return [(name, int(found[name])) for name in frames]


# Columns by which a gold table's files are kept apart, so that a date range reads only its months.
PARTITIONED_BY = {"fact_sales": ["order_month"]}

# Tables whose rows refer to those of others.
GOLD_DEPENDS_ON = {"fact_sales": ["dim_date", "dim_customer", "dim_product", "dim_sales_territory", "dim_sales_person"]}


def gold_tables(src: Sources) -> dict[str, Callable[[], DataFrame]]:
    """How each gold table is made from the sources. None needs another: their keys are hashes.

    Rows of tables that are ``PARTITIONED_BY`` columns come spread by them.
    """
    return {
        "dim_date": lambda: marts.dim_date(src.spark),
        "dim_customer": lambda: marts.dim_customer(src.customer_accounts, src.people),
        "dim_product": lambda: marts.dim_product(src.products, src.subcategories, src.categories),
        "dim_sales_territory": lambda: marts.dim_sales_territory(src.territories),
        "dim_sales_person": lambda: marts.dim_sales_person(src.sales_reps, src.people),
        "fact_sales": lambda: marts.fact_sales(src.order_lines, src.order_headers, ("order_month",), by_month=True),
    }


def warehouse_build(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, parallelism: int = 6, checks: dict[str, list[Check]] = GOLD_CHECKS
) -> DataFrame:
    """Staging views, then the six gold tables: written, tested, and published if they pass.

    Staging views are registered under their names and stay lazy; their row
    counts come from one job. The gold tables do not depend on each other's
    content (keys are hashed), so they are written as concurrent Spark jobs,
    which keeps a cluster busy while the small dimensions finish early. Each
    table's tests run on its unpublished copy and save their failing rows. A
    table that fails a blocking test is not published, nor is one that refers to
    it: their previous copies stay current. Row counts are those of the new
    copies, published or not.
    """
    src = Sources(spark, source_dir)
    views = {}
    for view, (table, build) in staging.SALES_STAGING.items():
        df = build(src.table(table))
        df.createOrReplaceTempView(view)
        views[view] = df
    counts = _count_all(views)
    gold = gold_tables(src)

    def build_one(name: str) -> tuple[str, str, DataFrame, int]:
        version = warehouse.stage(gold[name](), name, "gold", PARTITIONED_BY.get(name), spread=False)
        table = warehouse.read_version(name, version, "gold")
        return name, version, table, table.count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        built = list(pool.map(build_one, gold))
    written: dict[str, DataFrame] = {"order_headers": src.order_headers}
    for name, _, table, n in built:
        written[name] = table
        counts.append((name, n))

    def test_one(name: str) -> list[str]:
        return [check_name for check_name, _, status in run_checks(warehouse, written, checks.get(name, []), f"{name}_test_failures") if status == "fail"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        failed = dict(zip(gold, pool.map(test_one, gold), strict=True))
    stopped = {name for name in gold if any(c.blocking and c.check_name in failed[name] for c in checks.get(name, []))}
    stopped |= {name for name, needed in GOLD_DEPENDS_ON.items() if stopped.intersection(needed)}
    for name, version, _, _ in built:
        if name not in stopped:
            warehouse.publish(name, version, "gold")
    failed_checks = ",".join(sorted(c for names in failed.values() for c in names))
    status = spark.createDataFrame([("blocked" if stopped else "ok", failed_checks)], "status string, failed_checks string")
    warehouse.write(status, "build_status", "quality")
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def build_is_blocked(warehouse: Warehouse) -> bool:
    if not warehouse.exists("build_status", "quality"):
        return False
    return warehouse.read("build_status", "quality").first()["status"] == "blocked"


def check_row_counts(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Row counts of the raw, staging and gold layers of the sales fact, in one job."""
    fact_rows = marts.fact_sales(order_lines, order_headers).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        order_headers.agg(F.count(F.lit(1)).alias("n")).select(F.lit("order_headers").alias("relation"), "n"),
        order_lines.agg(F.count(F.lit(1)).alias("n")).select(F.lit("order_lines").alias("relation"), "n"),
        staging.stg_sales_order_header(order_headers).agg(F.count(F.lit(1)).alias("n")).select(F.lit("stg_sales_order_header").alias("relation"), "n"),
        staging.stg_sales_order_detail(order_lines).agg(F.count(F.lit(1)).alias("n")).select(F.lit("stg_sales_order_detail").alias("relation"), "n"),
        order_lines.agg(F.count_distinct("sales_order_detail_id").alias("n")).select(F.lit("current_lines").alias("relation"), "n"),
        fact_rows.select(F.lit("fact_sales").alias("relation"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", F.col("n").cast("long").alias("row_count"))


# ---------------------------------------------------------------- incremental fact load


# What a stored fact row was made of; a run compares these with the sources to find what has changed.
_MADE_OF = ("line_version", "header_revision")


class MonthlyFact:
    """A written fact_sales, stored by order month, that is brought up to date month by month.

    ``extra`` columns of ``marts.fact_sales_from_current`` are kept beside the fact's own.
    """

    def __init__(self, warehouse: Warehouse, name: str, order_lines: DataFrame, order_headers: DataFrame, extra: tuple[str, ...] = ()):
        self.columns = [*marts.FACT_SALES_COLUMNS, *extra]
        self._keys = [c for c in marts.FACT_SALES_COLUMNS if c.endswith("_key")]
        self._extra = (*extra, *_MADE_OF, "order_month")
        schema = marts.fact_sales(order_lines, order_headers, self._extra).schema
        self.table = PartedTable(warehouse, name, "order_month", schema)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)

    def _packed(self, rows: DataFrame) -> DataFrame:
        """Rows with their hashed keys as bytes, half as long as their text, for moving them."""
        return rows.withColumns({k: F.unhex(k) for k in self._keys})

    def _changed(self, order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
        """Lines whose stored row is missing, or made of other versions than the current ones, or to go."""
        lines = current_lines(order_lines).select("sales_order_id", "sales_order_detail_id", F.col("modified_date").alias("line_version"))
        heads = current_headers(order_headers).select("sales_order_id", F.col("revision_number").alias("header_revision"))
        key = "sales_order_detail_id"
        now = lines.join(heads, "sales_order_id").select(key, F.struct(*_MADE_OF).alias("now"))
        stored = self.table.read().select(key, F.struct(*_MADE_OF).alias("stored"), F.col("order_month").alias("stored_month"))
        return now.join(stored, key, "full").where(~F.col("now").eqNullSafe(F.col("stored"))).select(key, "stored_month").checkpoint()

    def refresh(self, order_lines: DataFrame, order_headers: DataFrame) -> None:
        """Make the stored fact equal to one built from these sources, rewriting only months that differ.

        What has changed is found by comparing versions, read as a few narrow columns, so rows that arrive late with
        an old date count like any other. Only the lines concerned are computed anew. A month is written if any value
        in it differs afterwards. A run stopped midway leaves the table as it was.
        """
        if not self.table.exists():
            self.table.replace(marts.fact_sales(order_lines, order_headers, self._extra, by_month=True), spread=False)
            return
        changed = self._changed(order_lines, order_headers)
        lines = current_lines(order_lines.select(*marts.FACT_LINE_COLUMNS).join(changed, "sales_order_detail_id", "left_semi")).checkpoint()
        heads = current_headers(order_headers.join(lines.select("sales_order_id").distinct(), "sales_order_id", "left_semi"))
        fresh = marts.fact_sales_from_current(lines, heads, self._extra).checkpoint()
        touched = {part_value(r[0]) for r in changed.where("stored_month is not null").select("stored_month").distinct().collect()}
        stored = self.table.read(touched.__contains__)
        old = stored.select("sales_order_detail_id", "order_month", *row_hashes(stored, self.columns)).join(changed, "sales_order_detail_id", "left_semi")
        new = fresh.select("order_month", *row_hashes(fresh, self.columns))
        both = old.select("order_month", *ROW_HASHES, F.lit(1).alias("_n")).unionByName(new.withColumn("_n", F.lit(-1)))
        sums = both.groupBy("order_month").agg(F.sum("_n").alias("_n"), *(F.sum(F.col(h) * F.col("_n")).alias(h) for h in ROW_HASHES))
        differing = sums.where(" or ".join(f"{c} <> 0" for c in ("_n", *ROW_HASHES)))
        months = {part_value(r[0]) for r in differing.collect()}
        if months:
            kept = self._packed(self.table.read(months.__contains__)).join(changed, "sales_order_detail_id", "left_anti")
            own = F.coalesce(F.col("order_month").cast("string"), F.lit(part_value(None))).isin(*months)
            rows = kept.unionByName(self._packed(fresh.where(own))).hint("rebalance", F.col("order_month")).sortWithinPartitions("order_month")
            self.table.replace(rows.withColumns({k: F.lower(F.hex(k)) for k in self._keys}), months, spread=False)


def incremental_fact_load(spark: SparkSession, order_lines: DataFrame, order_headers: DataFrame, warehouse: Warehouse, name: str = "fact_sales_incremental") -> DataFrame:
    """Bring the written fact up to date with the sources and return it, with ``source_modified_at``."""
    fact = MonthlyFact(warehouse, name, order_lines, order_headers, ("source_modified_at",))
    fact.refresh(order_lines, order_headers)
    return fact.read()


def fact_month_refresh(order_lines: DataFrame, order_headers: DataFrame, cutoff: dt.datetime, warehouse: Warehouse, name: str = "fact_sales_by_month") -> DataFrame:
    """Refresh the fact from its state at ``cutoff``, and report each month's rows and whether it was rewritten.

    The state at the cutoff is what the source rows modified before it give.
    """
    fact = MonthlyFact(warehouse, name, order_lines, order_headers)
    known = F.col("modified_date") < F.lit(cutoff)
    fact.refresh(order_lines.where(known), order_headers.where(known))
    before = fact.table.parts()
    fact.refresh(order_lines, order_headers)
    after = fact.table.parts()
    rows = []
    for month in sorted(before.keys() | after.keys()):
        old, new = before.get(month), after.get(month)
        rows.append((None if month == part_value(None) else dt.date.fromisoformat(month), old.row_count if old else 0, new.row_count if new else 0, old != new))
    return warehouse.spark.createDataFrame(rows, "order_month date, rows_before bigint, rows_after bigint, rewritten boolean")


# ---------------------------------------------------------------- type-2 history


def territory_versions(accounts: DataFrame) -> DataFrame:
    """Type-2 versions of each account's territory from its rows in modified_date order.

    A version starts at a customer's first row and wherever the territory differs
    from the previous row's (NULL-safe). Previous and next rows come from
    ``with_neighbors``, so one customer with a very long history is spread over
    many tasks rather than sorted in one.
    """
    rows = accounts.select("customer_id", "territory_id", "modified_date").dropDuplicates(["customer_id", "modified_date"])
    linked = with_neighbors(rows, ["customer_id"], "modified_date", ["territory_id"])
    starts = linked.filter(
        F.col("_prev").isNull() | ~F.col("_prev.territory_id").eqNullSafe(F.col("territory_id"))
    ).select("customer_id", "territory_id", "modified_date")
    versions = with_neighbors(starts, ["customer_id"], "modified_date", [])
    return versions.select(
        "customer_id",
        "territory_id",
        F.col("modified_date").alias("valid_from"),
        F.col("_next.modified_date").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


HISTORY_SCHEMA = "customer_id bigint, territory_id int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, kept_in string"


def customer_territory_history(spark: SparkSession, customer_accounts: DataFrame, warehouse: Warehouse, name: str = "customer_territory_history") -> DataFrame:
    """Bring the written history up to date: close versions that have ended and add new ones.

    Current versions are kept in one part of the table and closed ones in others, which are never written again.
    Only customers with account rows after their current version's start are looked at anew; without any, nothing is
    written.
    """
    schema = spark.createDataFrame([], HISTORY_SCHEMA).schema
    table = PartedTable(warehouse, name, "kept_in", schema)
    columns = [c for c in schema.names if c != "kept_in"]
    current = table.read(lambda part: part == "current").select(*columns)
    starts = current.select("customer_id", F.col("valid_from").alias("_from"))
    rows = customer_accounts.select("customer_id", "territory_id", "modified_date").join(starts, "customer_id", "left")
    newer = rows.filter(F.col("_from").isNull() | (F.col("modified_date") > F.col("_from"))).drop("_from").checkpoint()
    if not table.exists() or not newer.isEmpty():
        customers = newer.select("customer_id").distinct()
        known = current.join(customers, "customer_id", "left_semi").select("customer_id", "territory_id", F.col("valid_from").alias("modified_date"))
        versions = current.join(customers, "customer_id", "left_anti").unionByName(territory_versions(known.unionByName(newer)))
        closed = f"closed-{warehouse.sequence(name) + 1:06d}"
        table.replace(versions.withColumn("kept_in", F.when(F.col("is_current"), "current").otherwise(closed)), ["current"])
    return table.read().select(*columns)


# ---------------------------------------------------------------- freshness


def source_freshness(
    tables: dict[str, DataFrame],
    now: dt.datetime,
    loaded_at: str = "modified_date",
    warn_after_hours: float = 24,
    error_after_hours: float = 72,
) -> DataFrame:
    """Age of each table's newest row; 'error' past the error age, 'warn' past the warning age."""
    parts = [df.agg(F.max(loaded_at).alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # timestampdiff on timestamps without zone counts wall-clock microseconds, unaffected by daylight saving
    now_text = now.strftime("%Y-%m-%d %H:%M:%S.%f")
    micros = F.expr(f"timestampdiff(MICROSECOND, CAST(max_loaded_at AS TIMESTAMP_NTZ), TIMESTAMP_NTZ '{now_text}')")
    out = out.withColumn("age_hours", (micros / F.lit(3_600_000_000.0)).cast("double"))
    status = (
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > error_after_hours, "error")
        .when(F.col("age_hours") > warn_after_hours, "warn")
        .otherwise("pass")
    )
    return out.select("table_name", F.col("max_loaded_at").cast("timestamp_ntz"), "age_hours", status.alias("status"))
