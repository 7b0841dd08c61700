"""Web archives (WARC 1.1): writing captures, reading records, and assembling them into transactions.

A capture is a request, a response (or a revisit that refers to an earlier response with the same
payload) and a metadata record, tied together by ``WARC-Concurrent-To``.  Either side may carry that
header and it may repeat, so the assembly follows it in both directions.

Archives are written by Spark's text writer, a record per row with the blank lines between records
as the row separator, and read as whole files, so any file system Spark reaches will do.

Defined results: a NULL page text is an empty payload; of pages with equal payloads the one with the
smallest id is the response; a NULL url gives a record without target; rows that repeat an id are one
capture; a request or metadata record without its response still gives a row; an empty table gives an
empty archive and no row; extra columns are ignored.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURED = ("response", "revisit", "resource")
KINDS = ("response", "request", "metadata")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
RECORDS_PER_FILE = 30_000  # a file is read back as one value
RECORD = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()),
                    ("date", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD_DDL = ("record_id string, type string, target_uri string, date string, concurrent_to array<string>, "
              "refers_to string, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, kind: str = "response") -> str:
    """A version 8 UUID that holds the page's id and the record's kind."""
    number = KINDS.index(kind) << 96 | (page_id is None) << 95 | ((page_id or 0) & (1 << 64) - 1) >> 62 << 80
    return f"<urn:uuid:{uuid.UUID(int=number | 8 << 76 | 2 << 62 | (page_id or 0) & (1 << 62) - 1)}>"


def page_of(identifier: str | None) -> int | None:
    """The page id inside an identifier made by :func:`record_id`."""
    if identifier is None:
        return None
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    value = (number >> 80 & 3) << 62 | number & (1 << 62) - 1
    return None if number >> 95 & 1 else value - (1 << 64) if value >> 63 else value


def _record(kind: str, identifier: str, date: str, url: str | None, block: bytes, **headers) -> bytes:
    url = None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    head = {"WARC-Type": kind, "WARC-Record-ID": identifier, "WARC-Date": date, "WARC-Target-URI": url,
            **{k.replace("_", "-"): v for k, v in headers.items()}, "Content-Length": len(block)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items() if v is not None), "\r\n"]).encode() + block


def capture_records(page_id, url, html: bytes, first_id, date: str) -> list[bytes]:
    """The three records of one page; ``first_id`` names the page whose payload it repeats, if any."""
    me, digest = record_id(page_id), f"sha1:{payload_digest(html)}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    reply = {"Content_Type": "application/http; msgtype=response", "WARC_Payload_Digest": digest}
    if first_id is None:
        main = _record("response", me, date, url, http + html, **reply)
    else:
        main = _record("revisit", me, date, url, http, WARC_Profile=REVISIT, WARC_Refers_To=record_id(first_id), **reply)
    return [_record("request", record_id(page_id, "request"), date, url, b"GET / HTTP/1.1\r\n\r\n",
                    Content_Type="application/http; msgtype=request", WARC_Concurrent_To=me), main,
            _record("metadata", record_id(page_id, "metadata"), date, url, b"charset: utf-8\r\n",
                    Content_Type="application/warc-fields", WARC_Concurrent_To=me)]


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped archives under ``path``.

    Payloads of at least ``least_revisit_bytes`` that occurred under a smaller id become revisits.
    """
    pages = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url",
                             "coalesce(cast(cast(html as string) as binary), X'') html")
    digests = pages.where(F.octet_length("html") >= least_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(repeated, "digest").where("page_id > first_id").select("page_id", "first_id").distinct()
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                columns = [c.to_pylist() for c in batch.slice(i, 256).columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r for row in zip(*columns) for r in capture_records(*row, date)], pa.binary())], ["value"])

    (pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "first_id")
     .mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(content: bytes):
    """The records of one archive file, plain or gzipped, as dictionaries with the fields of ``RECORD``."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, linked = {}, []
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
            if name.lower() == "warc-concurrent-to":
                linked.append(value.strip())
        block = file.read(int(head.get("content-length", 0)))
        size = None
        if head.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
            size = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n")
                         if x.lower().startswith(b"content-length:")), None)
        kind = head.get("warc-type")
        yield {"record_id": head.get("warc-record-id"), "type": kind, "target_uri": head.get("warc-target-uri"),
               "date": head.get("warc-date"), "concurrent_to": linked, "refers_to": head.get("warc-refers-to"),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit"
               else payload_digest(block), "payload_bytes": size if kind == "revisit" else len(block), "payload": block}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; payloads and their digests are those read, not those declared."""
    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    size += len(record["payload"]) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[gtw][zxa]*").load(path)
    return files.select("content").mapInArrow(read, RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, response, requests, metadata``.

    ``requests`` and ``metadata`` hold all linked records of their kind, none of them lost, by record id.
    """
    main, other = records.where(F.col("type").isin(*CAPTURED)), records.where(F.col("type").isin("request", "metadata"))
    links = main.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture_id")).union(
        other.select("record_id", F.explode("concurrent_to").alias("capture_id"))).distinct()
    fields = F.struct(*[c for c in records.columns if c != "type"])
    parts = (other.join(links, "record_id", "left")
             .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
             .agg(*[F.sort_array(F.collect_list(F.when(F.col("type") == kind, fields))).alias(name)
                    for kind, name in (("request", "requests"), ("metadata", "metadata"))]))
    response = main.groupBy(F.col("record_id").alias("capture_id")).agg(
        *[F.first(c).alias(c) for c in records.columns if c != "record_id"])
    return response.join(parts, "capture_id", "full").select(
        "capture_id", F.when(F.col("type").isNotNull(), F.struct(*[c for c in records.columns if c != "record_id"]))
        .alias("response"), *[F.coalesce(c, F.array()).alias(c) for c in ("requests", "metadata")])
