"""Web archives (WARC 1.1) with an index, and reading selected records back.

Writing first yields an index: file, offset, length, URL and payload digest of
every record.  Records are chosen from it with ordinary filters and joins;
their byte ranges are sorted, neighbouring ranges become one read, and the
records are cut from that.  Each record is a gzip member of its own.

Of records with the same payload the one with the largest page_id stores it
(``response``); the others refer to it (``revisit``).  Null payloads are empty,
null URLs are written as empty.  Rows with equal page_id and payload are all
responses if the page_id is the largest; rows without page_id never store for
others.  An empty table gives no archive and an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.files import SharedWriter, locate
from gmvkit.llm.tables import read_table, staged
from gmvkit.session import new_work_dir, ship_package

#: Ranges closer than this are read together, up to READ_BYTES at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _line(text: str | None) -> str:
    """Header values stay on one line."""
    return (text or "").replace("\r", "%0D").replace("\n", "%0A")


def format_record(page_id: int | None, url: str | None, payload: bytes, date: str,
                  refers_to: int | None, refers_url: str | None) -> tuple[bytes, str]:
    """An uncompressed record and its payload digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
            "WARC-Date": date, "WARC-Target-URI": _line(url), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if page_id is not None:
        head["X-Page-ID"] = str(page_id)
    if refers_to is not None:
        head |= {"WARC-Profile": _SAME, "WARC-Refers-To": _record_id(refers_to),
                 "WARC-Refers-To-Target-URI": _line(refers_url), "X-Refers-To-Page-ID": str(refers_to)}
    body = http + (payload if refers_to is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n", digest


def parse_record(data: bytes) -> tuple:
    """The row of ``RECORDS`` that an uncompressed record holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
    page, refers = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
    return (None if page is None else int(page), fields["WARC-Target-URI"], fields["WARC-Type"], size, digest,
            None if refers is None else int(refers), payload if fields["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition of (page_id, url, html); returns the stored index.

    ``date`` is the capture time that all records carry.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    digest = F.concat(F.sha1("payload"), F.length("payload").cast("string"))
    # one row per repeated payload: who stores it
    stored = rows.where("page_id is not null").groupBy(digest.alias("key")).agg(
        F.max(F.struct("page_id", "url")).alias("to"), F.count("*").alias("n")).where("n > 1").select("key", "to")
    marked = rows.withColumn("key", digest).join(stored, "key", "left").select(
        "page_id", "url", "payload", F.when(~F.col("to.page_id").eqNullSafe(F.col("page_id")), F.col("to")).alias("to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", None
        for batch in batches:
            index = []
            for page_id, url, payload, to in zip(*(batch[k] for k in range(4))):
                to, page_id, url = to.as_py() or {}, page_id.as_py(), url.as_py()
                record, digest = format_record(page_id, url, payload.as_py(), date, to.get("page_id"), to.get("url"))
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record) + packer.flush()
                file = file or SharedWriter(folder, name)
                index.append((name, file.write(data), len(data), page_id, url, digest, "revisit" if to else "response"))
            if index:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*index), (
                    pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                    names=["file", "offset", "length", "page_id", "url", "digest", "record_type"])
        if file:
            file.close()

    return staged(marked.mapInArrow(write, INDEX), "archive-index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records at the given rows of an index (file, offset, length), as ``RECORDS``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(folder)

        def fetch(name: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
            low = ranges[0][0]
            with system.open_input_file(f"{root}/{name}") as file:
                data = file.read_at(ranges[-1][0] + ranges[-1][1] - low, low)
            rows = [parse_record(zlib.decompress(data[at - low:at - low + size], 31)) for at, size in ranges]
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (
                pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()))],
                names=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

        name, ranges = None, []
        for batch in batches:
            for file, at, size in zip(*(batch[k].to_pylist() for k in range(3))):
                if ranges and (file != name or at - sum(ranges[-1]) > GAP_BYTES or at + size - ranges[0][0] > READ_BYTES):
                    yield fetch(name, ranges)
                    ranges = []
                name = file
                ranges.append((at, size))
        if ranges:
            yield fetch(name, ranges)

    tasks = max(1, -(-(selected.agg(F.sum("length")).first()[0] or 0) // (4 * READ_BYTES)),
                selected.sparkSession.sparkContext.defaultParallelism)
    return selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset") \
        .sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold for each."""
    folder = new_work_dir(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
