"""Write pages to WARC archives and read archives in parallel.

Every record is a gzip member of its own. A reading task gets a range of bytes: it looks for the
mark that gzip members begin with, takes the first one that opens with a WARC header, and reads all
records that start inside its range, also past its end.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.shared_files import file_system, new_file
from spokehouse.llm.skew import join_fresh

SPLIT_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"


def _record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time; a fixed one makes repeated tasks write the same bytes
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page to archives in ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id holds the payload and the
    others refer to it; rows that repeat that id hold it too. A NULL payload counts as an empty one. A page
    without an id holds its own payload, if no page with an id has the same. Other columns are not read.
    """
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)  # also for an empty table
    body = F.encode(F.coalesce(payload, F.lit("")), "utf-8")
    read = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("body"), F.sha1(body).alias("digest"))
    shared = read.where(F.length("body") >= least_bytes).groupBy("digest").agg(F.max("key").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept")
    linked = join_fresh(read, shared, "digest", "left")
    refers = F.when(~F.col("kept").eqNullSafe(F.col("key")), F.col("kept"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        with new_file(f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz") as f:
            for batch in batches:
                for page, link, data, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
                    f.write(_record(page, link, data, digest, refers_to))
                    n += 1
        yield pa.record_batch({"n": [n]})

    linked.select("key", "url", "body", refers.alias("refers_to")).mapInArrow(write, "n long").agg(F.sum("n")).collect()


class _Member:
    """Reads gzip members of a file one after the other, from a given byte on, and each byte once."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at = file, at
        self.ahead, self.held = at, b""  # how far the file has been read, and what of that is left

    def read(self) -> Iterator[bytes]:
        """The contents of the member that starts here. Afterwards ``at`` is where the next one starts."""
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            if not self.held:
                self.held = self.file.read_at(CHUNK, self.ahead)
                self.ahead += len(self.held)
            if not self.held:
                raise EOFError(f"a record that starts at byte {self.at} is cut off")
            data, self.held = self.held, b""
            yield unpack.decompress(data)
        self.held = unpack.unused_data
        self.at = self.ahead - len(self.held)


def _opens_record(file: pa.NativeFile, at: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(file.read_at(4096, at), 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record that starts in the range does."""
    at = start
    while at < end:
        data = file.read_at(CHUNK + len(MAGIC) - 1, at)
        found = data.find(MAGIC)
        while found >= 0:
            if at + found >= end:
                return None
            if _opens_record(file, at + found):
                return at + found
            found = data.find(MAGIC, found + 1)
        at += CHUNK
    return None


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, body


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _parse(record: bytes) -> tuple:
    head, body = _headers(record)
    http, payload = _headers(body[: int(head["content-length"])])
    revisit = head["warc-type"] == "revisit"
    size = int(http.get("content-length", 0)) if revisit else len(payload)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return _number(head.get("warc-record-id")), head.get("warc-target-uri"), head["warc-type"], size, digest, _number(head.get("warc-refers-to")), None if revisit else payload.decode("utf-8", "replace")


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, with the columns of ``RECORDS``.

    Digest and size of a response are those of the payload that is there, of a revisit those its headers give.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
        for batch in batches:
            for uri, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, path = file_system(uri)
                with store.open_input_file(path) as file:
                    end = min(end, file.size())
                    first = _first_record(file, start, end)
                    member, rows, held = _Member(file, end if first is None else first), [], 0
                    while member.at < end:
                        row = _parse(b"".join(member.read()))
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += row[3]
                        if held > CHUNK * 16 or member.at >= end:
                            yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                            rows, held = [], 0

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length").where("length > 0")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = files.select("path", "length", start.alias("start")).select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    # A split is a small row but much work: with a fixed number of partitions, adaptive execution doesn't merge them.
    return splits.repartition(max(1, splits.count())).mapInArrow(read, RECORDS)
