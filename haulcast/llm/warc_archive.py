"""Web archives without repeated payloads.

Pages with equal payloads keep one response record, the one with the smallest page id; the others
become revisit records that refer to it.  Only headers are shuffled by payload digest.  Each task
writes archives of its own (``.warc.gz``, one gzip member per record) through a file system that
all executors share, and tells their names; a retried task writes new ones, so the names that come
back are exactly the complete archives.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.session import work_dir

#: Payload bytes in an archive before the next is begun.
ARCHIVE_BYTES = 1 << 30
#: Payloads from this many bytes on are stored once.
LEAST_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id`` and ``refers_to`` of all pages whose payload a page with a smaller id has as well.

    Only payloads of ``least_bytes`` and more count; a null payload is empty.  Null page ids come last.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return headers.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "refers_to").distinct()


def _fields(kind: str, **fields: object) -> bytes:
    return "".join([f"{kind}\r\n", *(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record: a response with its payload, or a revisit with the response's headers alone."""
    revisit = refers_to is not None
    digest = base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
    block = _fields("HTTP/1.1 200 OK", Content_Type="text/html; charset=utf-8", Content_Length=len(payload)) + (b"" if revisit else payload)
    head = _fields(
        "WARC/1.1",
        WARC_Type="revisit" if revisit else "response",
        WARC_Record_ID=f"<urn:page:{'' if page_id is None else page_id}>",
        WARC_Date=date,
        WARC_Target_URI=" ".join((url or "").split()) or None,
        WARC_Payload_Digest=f"sha1:{digest}",
        WARC_Refers_To=f"<urn:page:{refers_to}>" if revisit else None,
        WARC_Profile=PROFILE if revisit else None,
        Content_Type="application/http; msgtype=response",
        Content_Length=len(block),
    )
    return head + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` under ``path``; returns ``archive`` and ``records``.

    ``path`` lies where every executor can write (a local folder only when all share it).  ``date``
    is the capture date.  Repeated rows and rows without a page id each get a record; rows that
    share the smallest page id of a payload are all responses.  An empty table gives no archives.
    """
    spark = pages.sparkSession
    marked = pages.select("page_id", "url", "html").join(resolve_revisits(pages, least_bytes).withColumnRenamed("page_id", "id"), F.col("page_id").eqNullSafe(F.col("id")), "left").drop("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out, name, size, records, done = None, "", 0, 0, []
        for batch in texts.slices(batches, "html"):
            for page_id, url, page, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                    out.write(_gzip(_fields("WARC/1.1", WARC_Type="warcinfo", WARC_Record_ID=f"<urn:uuid:{uuid.uuid4()}>", WARC_Date=date, WARC_Filename=name, Content_Type="application/warc-fields", Content_Length=0) + b"\r\n\r\n"))
                payload = (page or "").encode()
                out.write(_gzip(record(page_id, url, payload, refers_to, date)))
                size, records = size + len(payload), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, records))
                    out = None
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.RecordBatch.from_arrays([pa.array([f"{path}/{n}" for n, _ in done], pa.string()), pa.array([r for _, r in done], pa.int64())], names=["archive", "records"])

    marked.mapInArrow(write, "archive string, records long").write.parquet(index := f"{path}-index")
    return spark.read.parquet(index)


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of an archive, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    data = stream.read(READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or stream.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends inside a record")


def _parse(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line), rest


def _page(urn: str | None) -> int | None:
    """The page id in a record's name."""
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records of the ``archive`` files: id, url, digest, size, type, reference and, of responses, ``html``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, file = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(file, compression=None) as stream:
                    rows, size = [], 0
                    for member in _members(stream):
                        head, block = _parse(member)
                        if head["WARC-Type"] == "warcinfo":
                            continue
                        http, payload = _parse(block[: int(head["Content-Length"])])
                        page = payload.decode() if head["WARC-Type"] == "response" else None
                        rows.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), int(http["Content-Length"]), head["WARC-Payload-Digest"][5:], head["WARC-Type"], _page(head.get("WARC-Refers-To")), page))
                        size += len(payload)
                        if size > texts.SLICE_BYTES or len(rows) >= texts.BATCH_ROWS:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    spread = archives.select("archive").repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism), "archive")
    return spread.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page with equal payloads stored once, and list the records read back."""
    texts.prepare(spark)
    path = work_dir(spark, "archives")
    written = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path if "://" in path else f"file://{path.removeprefix('file:')}")
    return read_archives(written).drop("html", "url")
