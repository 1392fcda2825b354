"""WARC archives of web pages: writing with segmented and revisit records, and reading them back.

Each page becomes a response record whose HTTP block frames the HTML in chunks. Long blocks are cut into
segments: the first is the response, the rest are continuation records that name its id. Of pages with equal
payloads from ``SHARED`` bytes on, one is stored and the others are revisit records of it. Archives are text
files written by Spark, so they appear whole or not at all, and on any storage.

Reading takes archives of any writer, compressed as a whole or record by record. It parses each file by its records' lengths and
passes over records that hold no page, such as requests. Segments are grouped by their origin, wherever they lie, put in
order and checked against the total length; then the chunk framing is taken off. Only segments of cut
blocks are shuffled with their content.

Defined results: null HTML is empty. A null URL is written as an empty target. Rows that repeat both id and content are
archived each. Pages that another writer archived have no page_id, only their URL. A missing, surplus or broken segment raises an error.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer.llm.columns import stored, table
from barometer.session import new_work_dir

SHARED = 1000
#: Characters in a chunk, and bytes in a segment at most (a segment ends where a chunk does).
CHUNK, SEGMENT = 4096, 1 << 15
#: Records in a file; a file is read as a whole.
RECORDS = 4000


def record(kind: str, name: str, headers: dict[str, object], block: str) -> str:
    """One record without the line ends after it."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **headers, "Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items()) + "\r\n" + block


def response(name: str, headers: dict[str, object], payload: str, segment: int = SEGMENT) -> Iterator[str]:
    """The records of a page: a response and as many continuations as needed."""
    parts, size = ["HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"], 0
    blocks = []
    for start in range(0, len(payload), CHUNK):
        chunk = payload[start : start + CHUNK]
        framed = f"{len(chunk.encode()):x}\r\n{chunk}\r\n"
        length = len(framed.encode())
        if size and size + length > segment:
            blocks.append("".join(parts))
            parts, size = [], 0
        parts.append(framed)
        size += length
    blocks.append("".join([*parts, "0\r\n\r\n"]))
    if len(blocks) == 1:
        yield record("response", name, headers, blocks[0])
        return
    total = sum(len(block.encode()) for block in blocks)
    yield record("response", name, {**headers, "WARC-Segment-Number": 1}, blocks[0])
    for number, block in enumerate(blocks[1:], 2):
        own = {"WARC-Date": headers["WARC-Date"], "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number}
        if number == len(blocks):
            own["WARC-Segment-Total-Length"] = total
        yield record("continuation", f"{name}:{number}", own, block)


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    while version := archive.readline():
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = archive.read(max(length, 0))
        if not version.startswith(b"WARC/") or len(block) != length or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"broken record {headers.get('warc-record-id')}")
        yield headers, block


def payload(block: bytes) -> bytes:
    """The body of an HTTP response, without chunked transfer framing."""
    at, parts = block.index(b"\r\n\r\n") + 4, []
    framing = [line.partition(b":")[2] for line in block[:at].lower().split(b"\r\n") if line.startswith(b"transfer-encoding:")]
    if not any(b"chunked" in value for value in framing):
        return block[at:]
    while True:
        end = block.index(b"\r\n", at)
        size = int(block[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(block[end + 2 : end + 2 + size])
        at = end + 4 + size


def write_archives(pages: DataFrame, path: str) -> None:
    """Archive the HTML of ``pages`` (page_id, url, html) in a new folder."""
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    shared = (pages.filter(F.octet_length("html") >= SHARED).groupBy("sha1")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"))
    known = pages.join(shared, "sha1", "left").select(
        "page_id", "url", "sha1", F.when(F.col("page_id") == F.col("stored"), None).otherwise(F.col("stored")).alias("stored"),
        F.when(F.col("stored").isNull() | (F.col("page_id") == F.col("stored")), F.col("html")).otherwise("").alias("html"))

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, sha1, stored, html in zip(*batch.columns, strict=True):
                page, sha1, stored = page.as_py(), sha1.as_py(), stored.as_py()
                headers = {"WARC-Date": date, "WARC-Target-URI": url.as_py().replace("\r", "%0D").replace("\n", "%0A"),
                           "WARC-Payload-Digest": f"sha1:{sha1}", "Page-ID": "" if page is None else page}
                if stored is None:
                    out += response(f"urn:page:{page}:{sha1}", headers, html.as_py())
                else:
                    headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                "WARC-Refers-To": f"<urn:page:{stored}:{sha1}>"}
                    out.append(record("revisit", f"urn:page:{page}:{sha1}", headers, ""))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    (known.mapInArrow(written, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS).text(path))


FACTS = "origin string, page_id long, record_type string, refers_to string, url string"
SIZES = "payload_bytes long, payload_digest string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a Spark schema text."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


def _measured(block: bytes) -> tuple[int, str]:
    body = payload(block)
    return len(body), hashlib.sha1(body).hexdigest()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page: page_id, size and SHA-1 of its payload as read, record_type, refers_to (a page_id) and url."""
    part = f"{FACTS}, {SIZES}, number long, total long, block binary"
    page = f"{FACTS}, copies long, {SIZES}"

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in records(gzip.open(io.BytesIO(content.as_py()))):
                    kind, number, key = headers["warc-type"], headers.get("warc-segment-number"), headers.get("page-id")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    origin = headers.get("warc-segment-origin-id", headers["warc-record-id"])
                    size = _measured(block) if kind == "response" and not number else (None, None)
                    rows.append((origin, int(key) if key else None, None if kind == "continuation" else kind, headers.get("warc-refers-to"),
                                 headers.get("warc-target-uri"), *size, int(number or 1), int(headers.get("warc-segment-total-length", 0)) or None,
                                 block if number else None))
                yield _batch(rows, part)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *facts, size, sha1, total, segments in zip(*batch.columns, strict=True):
                size, found = (size.as_py(), sha1.as_py()), {segment["number"]: segment["block"] for segment in segments.as_py()}
                if found:
                    block = b"".join(found[number] for number in sorted(found))
                    if sorted(found) != [*range(1, len(found) + 1)] or len(block) != total.as_py():
                        raise ValueError(f"incomplete record {facts[0]}")
                    size = _measured(block)
                rows.append((*(fact.as_py() for fact in facts), *size))
            yield _batch(rows, page)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    most = [F.max(name).alias(name) for name in ("page_id", "record_type", "refers_to", "url")]
    segments = F.collect_list(F.when(F.col("block").isNotNull(), F.struct("number", "block"))).alias("segments")
    pages = stored(files.mapInArrow(parsed, part).groupBy("origin").agg(
        *most, F.count("record_type").alias("copies"), F.max("payload_bytes").alias("payload_bytes"),
        F.max("payload_digest").alias("payload_digest"), F.max("total").alias("total"), segments).mapInArrow(joined, page), "pages")
    originals = pages.filter("record_type = 'response'").select(
        F.col("origin").alias("refers_to"), F.col("page_id").alias("original"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("sha1"))
    return (pages.join(originals, "refers_to", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), F.coalesce("payload_digest", "sha1").alias("payload_digest"),
                    "record_type", F.col("original").alias("refers_to"), "url"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, and return what reading the archives gives for each."""
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path)
