"""Streaming ingest of order lines into a table holding each line's latest version.

Files arriving in the input folder are read as a stream. Each micro-batch is
reduced to the newest version per sales_order_detail_id and merged into the
table: a batch row replaces the stored row of the same line only when it is
newer. The table is kept in buckets by line, and only buckets that get something
newer are written and published, before the batch is acknowledged, and the stream's progress lives in its checkpoint, so a
stop and restart neither loses nor duplicates rows. Replaying a batch after a
failure gives the same table, because keeping the newest version is idempotent;
a batch with nothing newer than the table writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.versions import latest_rows
from spokehouse.sources.parts import PartedTable
from spokehouse.sources.raw import SALES_SCHEMAS
from spokehouse.sources.warehouse import Warehouse

KEY = "sales_order_detail_id"
VERSION = "modified_date"


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The newest version per line over the stored table and a batch; exact repeats count once."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_rows(rows, [KEY], [F.col(VERSION).desc()])


BUCKET = "_bucket"


def _newer(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Lines of the batch that the table lacks or has in an earlier version."""
    stored = current.select(KEY, F.col(VERSION).alias("_stored"))
    newest = batch.groupBy(KEY, BUCKET).agg(F.max(VERSION).alias(VERSION))
    return newest.join(stored, KEY, "left").where(F.col("_stored").isNull() | (F.col(VERSION) > F.col("_stored")))


def _upsert_batch(table: PartedTable, buckets: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int"))
        met = {str(r[0]) for r in batch.select(BUCKET).distinct().collect()}
        changed = {str(r[0]) for r in _newer(table.read(met.__contains__), batch).select(BUCKET).distinct().collect()}
        if changed:  # replays and stale late rows change nothing
            rows = batch.where(F.col(BUCKET).isin(*map(int, changed))).select(*table.schema.names)
            table.replace(merge_latest(table.read(changed.__contains__), rows), changed)

    return apply


def order_lines_stream_upsert(
    spark: SparkSession,
    input_folder: str,
    pattern: str,
    checkpoint: str,
    warehouse: Warehouse,
    name: str = "order_lines_latest",
    layer: str = "silver",
    files_per_batch: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Process every file now in ``input_folder`` matching ``pattern``, then stop.

    What matches may also be a folder of files, as large tables are stored.
    Returns the table.

    All files that wait are merged into the table together. Each merge rewrites the buckets it touches, so merging file by
    file would write a large table again for every file; set ``files_per_batch`` only to have progress kept in between.

    Running it again later picks up only files that arrived since, from the same checkpoint. ``buckets`` must stay as it
    was when the table was made; give large tables thousands.
    """
    schema = spark.createDataFrame([], f"{SALES_SCHEMAS['order_lines']}, {BUCKET} int").schema
    table = PartedTable(warehouse, name, BUCKET, schema, layer)
    reader = spark.readStream.schema(SALES_SCHEMAS["order_lines"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(f"{input_folder}/{pattern}")
    query = (
        stream.writeStream.foreachBatch(_upsert_batch(table, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read().drop(BUCKET)
