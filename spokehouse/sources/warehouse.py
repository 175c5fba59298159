"""Written tables with atomic publication.

Parquet files cannot be updated in place, and overwriting a table while it is
being read loses data. So each write goes to a fresh version folder, and only
after the write job has committed is the table repointed at it by creating a
commit marker. Readers follow the newest marker; a job that dies half-way leaves
an unreferenced folder and the previous version stays current.

Layout under the warehouse root::

    <root>/<layer>/<table>/<version>/part-*.parquet
    <root>/<layer>/<table>/_commits/<sequence>        (holds the name of the version)

Paths may be on any Hadoop file system (HDFS, object stores, local), so file
operations go through Hadoop's FileSystem API rather than the local disk.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_FOLDER = "spokehouse-warehouse"

# Hashed keys hold 4 bits per character, which only codecs with an entropy stage make use of: a fact takes 40% less than with Snappy.
COMPRESSION = "zstd"

# Version name of the commit marker that drops a table.
DROPPED = "dropped"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach "
            "before running jobs that write tables"
        )
    return configured.rstrip("/")


def default_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/{WAREHOUSE_FOLDER}"


class _Fs:
    """The few Hadoop FileSystem calls the warehouse needs."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def create_new(self, path: str, text: str) -> bool:
        """Create a file with its text in one step; False, and nothing changed, when it already exists.

        Local disks and HDFS refuse to give a file a name that is taken. An object store without such
        a guarantee can lose one of two writes made at the same moment.
        """
        part = f"{path}.{uuid.uuid4().hex}.part"
        stream = self.fs.create(self._Path(part), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self.fs.getUri().getScheme() != "file":
            made = bool(self.fs.rename(self._Path(part), self._Path(path)))
        else:
            try:
                os.link(self._local(part), self._local(path))
                made = True
            except FileExistsError:
                made = False
        if self.exists(part):
            self.fs.delete(self._Path(part), False)
        return made

    def _local(self, path: str) -> str:
        return self._Path(path).toUri().getPath()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def matches(self, pattern: str) -> bool:
        return bool(self.fs.globStatus(self._Path(pattern)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))


class Warehouse:
    """Versioned Parquet tables under one root folder, grouped in layers (raw, gold, ...)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self._fs = _Fs(spark, self.root)

    def table_dir(self, name: str, layer: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def matches(self, pattern: str) -> bool:
        """Whether there is any file or folder of that glob pattern."""
        return self._fs.matches(pattern)

    def sequence(self, name: str, layer: str = "gold") -> int:
        """How many times the table has been published; 0 for a new one."""
        names = self._fs.list_names(f"{self.table_dir(name, layer)}/_commits")
        return max((int(n) for n in names if n.isdigit()), default=0)

    def _version(self, name: str, layer: str, sequence: int) -> str:
        return self._fs.read_text(f"{self.table_dir(name, layer)}/_commits/{sequence:012d}")

    def current_path(self, name: str, layer: str = "gold", sequence: int | None = None) -> str | None:
        """Folder of the published version, or None when the table was never published or was dropped.

        Give a ``sequence`` to stay with the version of that publication.
        """
        at = self.sequence(name, layer) if sequence is None else sequence
        version = self._version(name, layer, at) if at else DROPPED
        return None if version == DROPPED else f"{self.table_dir(name, layer)}/{version}"

    def exists(self, name: str, layer: str = "gold") -> bool:
        return self.current_path(name, layer) is not None

    def read(self, name: str, layer: str = "gold") -> DataFrame:
        path = self.current_path(name, layer)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has not been published")
        return self._read(path)

    def _read(self, path: str) -> DataFrame:
        """A version with the schema it was written with, which its files lack if it has no rows."""
        return self.spark.read.schema(StructType.fromJson(json.loads(self._fs.read_text(f"{path}/_schema")))).parquet(path)

    def read_version(self, name: str, version: str, layer: str = "gold") -> DataFrame:
        """One version of the table, published or not."""
        return self._read(f"{self.table_dir(name, layer)}/{version}")

    def stage(self, df: DataFrame, name: str, layer: str = "gold", partition_by: list[str] | None = None, spread: bool = True) -> str:
        """Write ``df`` to a new, unpublished version folder and return its name.

        With ``partition_by``, each partition gets about as many files as its size asks for. Without ``spread``, rows are
        written from where they are, which suits those already spread by these columns.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        if partition_by and spread:
            df = df.hint("rebalance", *map(F.col, partition_by))
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name, layer)}/{version}")
        self._fs.create_new(f"{self.table_dir(name, layer)}/{version}/_schema", df.schema.json())
        return version

    def publish(self, name: str, version: str, layer: str = "gold", after: int | None = None) -> bool:
        """Repoint the table at a staged version by adding a commit marker.

        With ``after``, only if that is still the last publication: False means that another writer came first,
        whose changes the staged version may lack.
        """
        self._fs.mkdirs(f"{self.table_dir(name, layer)}/_commits")
        while True:
            last = self.sequence(name, layer) if after is None else after
            if self._fs.create_new(f"{self.table_dir(name, layer)}/_commits/{last + 1:012d}", version):
                return True
            if after is not None:
                return False

    def drop(self, name: str, layer: str = "gold") -> None:
        """DROP TABLE: publish a tombstone, so the table reads as absent; its folders stay as history."""
        self.publish(name, DROPPED, layer)

    def write(self, df: DataFrame, name: str, layer: str = "gold", partition_by: list[str] | None = None, spread: bool = True) -> DataFrame:
        """Write (see ``stage``) and publish ``df`` as the new version of ``layer.name``; return the published table."""
        version = self.stage(df, name, layer, partition_by, spread)
        self.publish(name, version, layer)
        return self.read_version(name, version, layer)

    def scratch(self, label: str) -> str:
        """A new folder under the root for one run's intermediate files."""
        return f"{self.root}/_scratch/{label}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
