"""File scans and exports: CSV, JSON, Parquet, globs, and folders of extracts with differing headers."""

from __future__ import annotations

import csv
from urllib.parse import urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spokehouse.functions.keys import ROW_HASHES, row_hashes

# Text timestamps keep all six fractional digits; Spark's default text format stops at milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# CSV options for RFC 4180 files: quotes are escaped by doubling, fields may span lines, and
# leading or trailing blanks are data (Spark's writer would trim them by default).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIMESTAMP_OPTIONS,
}


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given (give one in pipelines).

    Fields may hold line breaks, which means that one task reads a whole file. Pass ``multi_line=False``
    for large files without such fields, and they are read in parts.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "sep": sep, "multiLine": str(multi_line).lower()})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None, array_file: bool = False) -> DataFrame:
    """Read JSON lines, or whole files holding one JSON array when ``array_file``."""
    reader = spark.read.options(**TIMESTAMP_OPTIONS).option("multiLine", "true" if array_file else "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_glob(spark: SparkSession, folder: str, pattern: str, fmt: str = "parquet", recursive: bool = False) -> DataFrame:
    """Read every file under ``folder`` matching ``pattern`` (e.g. '*.parquet') as one table."""
    reader = spark.read.format(fmt).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("inferSchema", "true")
    return reader.load(folder)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of the files in ``folder`` matching a glob ``pattern`` (a listing, not a read)."""
    jvm, p, fs = _hadoop(spark, folder)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, pattern)) or []
    return sorted(s.getPath().toString() for s in statuses if s.isFile())


def _header(path: str) -> list[str]:
    """The header fields of one CSV file, reading no further than its first line."""
    parts = urlparse(path)
    store, name = (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(path)
    line = b""
    with store.open_input_stream(name) as f:
        while b"\n" not in line and (more := f.read(1 << 14)):
            line += more
    return next(csv.reader([line.split(b"\n")[0].decode("utf-8-sig").rstrip("\r")]), [])


def read_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, header) of CSV files. Tasks open the files, many at a time."""

    def read(batches):
        for batch in batches:
            yield batch.assign(header=[_header(p) for p in batch["path"]])

    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return listed.repartition(max(1, min(len(paths), 10_000))).mapInPandas(read, "path string, header array<string>")


def scan_with_filename(spark: SparkSession, folder: str, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files whose headers differ as one table tagged by file.

    Files are grouped by header; each group is one CSV scan, and the groups are
    unioned by column name with missing columns NULL. Columns are read as text.
    Returns (rows with a ``file_name`` column, files with their header width).
    """
    headers = read_headers(spark, list_files(spark, folder, pattern)).checkpoint()
    tables = spark.createDataFrame([], "file_name string")
    for header, paths in headers.groupBy("header").agg(F.collect_list("path")).collect():
        df = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"`{h}` string" for h in header)).csv(paths)
        tables = tables.unionByName(df.withColumn("file_name", F.col("_metadata.file_name")), allowMissingColumns=True)
    return tables, headers.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.size("header").alias("column_count"))


def scan_tree(spark: SparkSession, root: str, schema: StructType | str, pattern: str = "*.parquet", folder: str = "folder") -> DataFrame:
    """Read all Parquet files below ``root``, at any depth, as one table, with the folder each row was in.

    Folders are paths relative to the root, '' for the root itself. Nothing is read out of their names.
    """
    base = f"{_hadoop(spark, root)[2].makeQualified(_hadoop(spark, root)[1]).toUri().getPath().rstrip('/')}/"
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).parquet(root)
    # the path comes as a URI; a plus sign in it stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring_index(path, base, -1) if base != "/" else F.regexp_replace(path, "^[^/]*//[^/]*/", "")
    return rows.withColumn(folder, F.regexp_replace(below, "/?[^/]*$", ""))


def folder_totals(rows: DataFrame, amount: str, folder: str = "folder") -> DataFrame:
    """Rows and the sum of an amount per folder."""
    return rows.groupBy(folder).agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).alias(amount))


def file_counts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Data rows and header fields per file; files without data rows count 0."""
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    return files.join(per_file, "file_name", "left").select(
        "file_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"), F.col("column_count").cast("int")
    )


def sink_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    df.write.mode("errorifexists").options(**{**CSV_OPTIONS, "sep": sep}).csv(path)


def sink_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def sink_json(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row; NULL fields are omitted."""
    df.write.mode("errorifexists").options(**TIMESTAMP_OPTIONS).json(path)


def sink_json_array(df: DataFrame, path: str, files: int) -> None:
    """JSON array files: each output file holds one array of the rows of its partition.

    Rows are spread over ``files`` partitions and serialized by Spark's
    ``to_json``; each partition's objects are joined into one array, written as
    the single line of that partition's file (no shuffle follows, so no file
    receives two arrays). A task holds the text of one file, so choose ``files`` by the table's size.
    """
    rows = df.repartition(files).select(F.to_json(F.struct(*df.columns), TIMESTAMP_OPTIONS).alias("value"))

    def one_array(batches):
        parts: list[str] = []
        for batch in batches:
            parts.extend(batch["value"].tolist())
        if parts:
            yield pd.DataFrame({"value": ["[" + ",".join(parts) + "]"]})

    rows.mapInPandas(one_array, "value string").write.mode("errorifexists").text(path)


def _bag(df: DataFrame) -> Row:
    """What equals that of another table of the same types if both are equal as multisets of rows."""
    return df.select(*row_hashes(df, df.columns)).agg(F.count(F.lit(1)), *map(F.sum, ROW_HASHES)).first()


def _blank_strings(df: DataFrame) -> DataFrame:
    """Empty strings as NULL, which is how a CSV round trip sees them."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def export_and_verify(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV, Parquet and JSON lines under ``folder`` and check each by reading it back."""
    schema = df.schema
    written = df.count()
    report = []
    folder = folder.rstrip("/")
    sink_csv(df, f"{folder}/csv")
    back = spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{folder}/csv")
    report.append(("csv", written, back.count(), _bag(_blank_strings(df)) == _bag(_blank_strings(back))))
    sink_parquet(df, f"{folder}/parquet")
    back = spark.read.schema(schema).parquet(f"{folder}/parquet")
    bag = _bag(df)
    report.append(("parquet", written, back.count(), bag == _bag(back)))
    sink_json(df, f"{folder}/json")
    back = spark.read.options(**TIMESTAMP_OPTIONS).schema(schema).json(f"{folder}/json")
    report.append(("json", written, back.count(), bag == _bag(back)))
    return spark.createDataFrame(report, "format string, rows_written bigint, rows_read_back bigint, same_rows boolean")
