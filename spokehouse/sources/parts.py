"""Tables made of parts, such as months, of which single ones can be replaced or added.

A part is a folder of Parquet files that is never changed once written. Which folders make up the
table stands in a small index, itself a table of the warehouse with one row per part. A change writes
the new parts and then publishes a new index, so readers see all of it or nothing, and the files of
other parts stay as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spokehouse.sources.warehouse import COMPRESSION, Warehouse

VERSION = "_version"
# What Spark calls the folder of a NULL value.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def part_value(value: object) -> str:
    """The text by which a table knows the part of a value."""
    return NULL_PART if value is None else str(value)


@dataclass(frozen=True)
class Part:
    value: str
    version: str
    row_count: int


class PartedTable:
    """A table with one part per value of ``column``. ``schema`` lists its columns, that one included."""

    def __init__(self, warehouse: Warehouse, name: str, column: str, schema: StructType, layer: str = "gold"):
        self.warehouse, self.name, self.column, self.schema, self.layer = warehouse, name, column, schema, layer
        self.folder = f"{warehouse.table_dir(name, layer)}/parts"

    def _index(self, sequence: int) -> dict[str, Part]:
        path = self.warehouse.current_path(self.name, self.layer, sequence)
        rows = self.warehouse.spark.read.parquet(path).collect() if path else []
        return {r.value: Part(*r) for r in rows}

    def exists(self) -> bool:
        return self.warehouse.exists(self.name, self.layer)

    def parts(self) -> dict[str, Part]:
        """The parts by value, which is the text of ``column``."""
        return self._index(self.warehouse.sequence(self.name, self.layer))

    def read(self, only: Callable[[str], bool] = lambda value: True) -> DataFrame:
        """The table, or only its parts of some values; files of other parts aren't opened."""
        return self._read([p for p in self.parts().values() if only(p.value)])

    def _read(self, parts: list[Part]) -> DataFrame:
        spark = self.warehouse.spark
        if not parts:
            return spark.createDataFrame([], self.schema)
        folders = [f"{self.folder}/{VERSION}={p.version}/{self.column}={p.value}" for p in parts]
        typed = StructType([*self.schema.fields, StructField(VERSION, StringType())])
        return spark.read.schema(typed).option("basePath", self.folder).parquet(*folders).select(*self.schema.names)

    def replace(self, rows: DataFrame, values: Iterable[str] | None = None, spread: bool = True) -> None:
        """Put ``rows`` in place of the parts of the given values, or of the whole table.

        Rows of other values must not be among them. A part for which there are no rows goes. If another writer
        publishes meanwhile, the index is made anew from theirs, so changes to different parts are all kept.
        Without ``spread``, rows are written from where they are, which suits those already spread by part.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        # rebalancing gives a part about as many files as its size asks for, however many tasks made its rows
        rows = rows.select(*self.schema.names)
        if spread:
            rows = rows.hint("rebalance", F.col(self.column))
        rows.write.option("compression", COMPRESSION).partitionBy(self.column).parquet(f"{self.folder}/{VERSION}={version}")
        self._publish(version, None if values is None else set(values))

    def add(self, rows: DataFrame) -> None:
        """Add parts whose values the table doesn't have yet."""
        self.replace(rows, [])

    def _written(self, version: str) -> list[Part]:
        """What a write has left: counted from the files' footers, which is all that an empty selection reads."""
        spark = self.warehouse.spark
        folder = f"{self.folder}/{VERSION}={version}"
        if not self.warehouse.matches(f"{folder}/{self.column}=*"):
            return []
        found = spark.read.schema(StructType([self.schema[self.column]])).parquet(folder).groupBy(self.column).count().collect()
        return [Part(part_value(r[0]), version, r[1]) for r in found]

    def _publish(self, version: str, values: set[str] | None) -> None:
        new = {p.value: p for p in self._written(version)}
        while True:
            sequence = self.warehouse.sequence(self.name, self.layer)
            kept = {} if values is None else {v: p for v, p in self._index(sequence).items() if v not in values}
            if kept.keys() & new.keys():
                raise ValueError(f"there were rows for parts that weren't to be replaced: {sorted(kept.keys() & new.keys())}")
            rows = [(p.value, p.version, p.row_count) for p in (kept | new).values()]
            index = self.warehouse.spark.createDataFrame(rows, "value string, version string, row_count bigint").coalesce(1)
            if self.warehouse.publish(self.name, self.warehouse.stage(index, self.name, self.layer), self.layer, after=sequence):
                return
