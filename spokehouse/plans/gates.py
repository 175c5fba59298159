"""Publish tables only if they pass their tests, and what is built from them only if all of them did.

A table that fails keeps its previous version, and so does everything that depends on it. Failing
rows are saved beside their test's name.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spokehouse.functions.codes import CUSTOMER_TYPES
from spokehouse.plans import star
from spokehouse.plans.loads import PARTITIONED_BY, Check, gold_tables, run_checks
from spokehouse.sources.raw import Sources
from spokehouse.sources.warehouse import Warehouse

FAILED, SKIPPED, PUBLISHED = "failed", "skipped", "published"


@dataclass(frozen=True)
class Relation:
    """Tables that are published together.

    ``build`` gets the tables built so far, by name, and returns its own. The relation is built only if all those it
    ``needs`` were published. Without ``spread``, its rows come already spread by the columns of ``partition_by``.
    """

    name: str
    build: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]
    checks: tuple[Check, ...] = ()
    needs: tuple[str, ...] = ()
    layer: str = "gold"
    partition_by: dict[str, list[str]] = field(default_factory=dict)
    spread: bool = True


def publish_tested(warehouse: Warehouse, relations: list[Relation], sources: dict[str, DataFrame], parallelism: int = 6) -> DataFrame:
    """Build, test and publish relations; one row each with the failing rows of its tests and what became of it.

    Relations that don't wait for others are built together and then tested, so tests may compare them with each
    other. Tests may also use the ``sources``.
    """
    tables = dict(sources)
    outcome: dict[str, tuple[int, str]] = {}

    def build(relation: Relation) -> dict[str, str]:
        made = relation.build(tables)
        return {name: warehouse.stage(df, name, relation.layer, relation.partition_by.get(name), relation.spread) for name, df in made.items()}

    def test(relation: Relation) -> int:
        return sum(failures for _, failures, _ in run_checks(warehouse, tables, list(relation.checks), f"{relation.name}_failing_rows"))

    waiting = list(relations)
    while waiting:
        ready = [r for r in waiting if all(n in outcome for n in r.needs)]
        if not ready:
            raise ValueError(f"relations that wait for each other or for unknown ones: {[r.name for r in waiting]}")
        waiting = [r for r in waiting if r not in ready]
        stopped = [r for r in ready if any(outcome[n][1] != PUBLISHED for n in r.needs)]
        outcome |= {r.name: (0, SKIPPED) for r in stopped}
        ready = [r for r in ready if r not in stopped]
        with ThreadPoolExecutor(parallelism) as pool:
            staged = list(pool.map(build, ready))
            for relation, versions in zip(ready, staged, strict=True):
                tables |= {name: warehouse.read_version(name, version, relation.layer) for name, version in versions.items()}
            failures = list(pool.map(test, ready))
        for relation, versions, failing in zip(ready, staged, failures, strict=True):
            outcome[relation.name] = (failing, FAILED if failing else PUBLISHED)
            for name, version in versions.items() if not failing else ():
                warehouse.publish(name, version, relation.layer)
    rows = [(r.name, *outcome[r.name]) for r in relations]
    return warehouse.spark.createDataFrame(rows, "relation string, failures bigint, status string")


def _keyed(table: str, *columns: str) -> tuple[Check, ...]:
    """Tests that columns are unique and not NULL."""
    return tuple(Check(f"{kind}_{table}_{c}", kind, table, (c,)) for c in columns for kind in ("unique", "not_null"))


_DIMENSION_KEYS = {"date_key": "dim_date", "customer_key": "dim_customer", "product_key": "dim_product", "territory_key": "dim_sales_territory", "sales_person_key": "dim_sales_person"}

STAR_TESTS: dict[str, tuple[Check, ...]] = {
    "dim_date": _keyed("dim_date", "date_key", "date_actual"),
    "dim_customer": (*_keyed("dim_customer", "customer_key", "customer_id"), Check("accepted_customer_type", "accepted_values", "dim_customer", ("customer_type",), list(CUSTOMER_TYPES))),
    "dim_product": (*_keyed("dim_product", "product_key", "product_id"), Check("list_price_not_negative", "expression", "dim_product", (), "list_price >= 0")),
    "dim_sales_territory": _keyed("dim_sales_territory", "territory_key", "territory_id"),
    "dim_sales_person": _keyed("dim_sales_person", "sales_person_key", "sales_person_id"),
    "fact_sales": (
        *(Check(f"not_null_fact_sales_{c}", "not_null", "fact_sales", (c,)) for c in ("date_key", "customer_key", "product_key", "order_qty", "net_amount")),
        *(Check(f"relationships_fact_sales_{key}", "relationships", "fact_sales", (key,), (dim, key)) for key, dim in _DIMENSION_KEYS.items()),
        Check("order_qty_positive", "expression", "fact_sales", (), "order_qty > 0"),
        Check("net_amount_not_negative", "expression", "fact_sales", (), "net_amount >= 0"),
        Check("unique_fact_sales_line", "unique_combination", "fact_sales", ("sales_order_id", "sales_order_detail_id")),
        Check("fact_subtotal", "fact_subtotal", "order_headers", ("fact_sales",), 0.01),
    ),
}


def gated_star_publish(source: Sources, warehouse: Warehouse, tests: dict[str, tuple[Check, ...]] = STAR_TESTS) -> DataFrame:
    """The six gold tables, each published if it passes, and the dashboard, refreshed if all of them were."""
    relations = [
        Relation(name, lambda _, name=name, build=build: {name: build()}, tests.get(name, ()), partition_by=PARTITIONED_BY, spread=False)
        for name, build in gold_tables(source).items()
    ]

    def cards(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return star.dashboard_cards(star.Star.from_tables(tables))

    relations.append(Relation("dashboard", cards, needs=tuple(r.name for r in relations), layer="dashboard"))
    return publish_tested(warehouse, relations, {"order_headers": source.order_headers})
