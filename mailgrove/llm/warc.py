"""Write pages to WARC 1.1 archives and read them back.

A long response is cut into segments: the first record is followed by continuation records
that name it as their origin. The reader groups segments by origin, puts them in order of
their numbers, verifies the total length, and takes the payload out of the HTTP response's
chunked transfer framing. A page whose payload another page has already delivered becomes a
revisit record without a payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir, ship_package
from mailgrove.sinks import write_table

#: Bytes of a record's block at most, of an HTTP chunk, and records in an archive file.
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 16384, 4096, 2000
#: Shorter payloads are stored every time.
LEAST_REVISIT_BYTES = 100
DATE = "2000-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
END = b"\r\n\r\n"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; chunk extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < line + 2 + size:
            raise ValueError("a chunk ends early")
        parts.append(body[line + 2 : line + 2 + size])
        at = line + size + 4


def record(block: bytes, **fields: str | int | None) -> bytes:
    """One WARC record without the blank lines after it; underscores in names stand for hyphens."""
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, original: int | None, digest: str | None = None) -> list[bytes]:
    """The records of a page: a revisit of page ``original`` if there is one, else a response in segments.

    A record is named by the page and its payload, so that pages without an id, or with the same, differ.
    ``digest`` is the payload's SHA-256, if it is known already.
    """
    digest = digest or hashlib.sha256(payload).hexdigest()
    name = lambda page, *part: f"<urn:page:{':'.join(map(str, ('' if page is None else page, digest, *part)))}>"
    common = {"WARC_Date": DATE, "WARC_Target_URI": re.sub(r"[\x00-\x20]", "", url or "") or None,
              "WARC_Payload_Digest": f"sha256:{digest}"}
    if original is not None:
        return [record(b"", WARC_Type="revisit", WARC_Record_ID=name(page_id), **common,
                       WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       WARC_Refers_To=name(original), Payload_Length=len(payload))]
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    several = len(parts) > 1
    out = [record(parts[0], WARC_Type="response", WARC_Record_ID=name(page_id), **common,
                  Content_Type="application/http;msgtype=response", WARC_Segment_Number=1 if several else None)]
    for n, part in enumerate(parts[1:], 2):
        out.append(record(part, WARC_Type="continuation", WARC_Record_ID=name(page_id, n), WARC_Date=DATE,
                          WARC_Segment_Origin_ID=name(page_id), WARC_Segment_Number=n,
                          WARC_Segment_Total_Length=len(block) if n == len(parts) else None))
    return out


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (by lower-case name) and block of every record of an archive file."""
    at = 0
    while at < len(data):
        head = data.index(END, at)
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = head + len(END)
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += len(END)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, payload) as compressed archives into the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the least
    id is stored and the others revisit it. A null payload counts as empty. Pages without an id are
    stored every time, and so are repeated rows. Spark writes the files, so ``path`` may lie in any
    store that it knows.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    digests = write_table(pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select(
        "page_id", F.sha2("payload", 256).alias("digest")), new_output_dir(spark, "page-digests"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id != original").select(
        "page_id", "digest", "original").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "original", "digest")), strict=True):
                records = page_records(*(x.as_py() for x in row))
                # The text column carries bytes as they are; Spark's writer doesn't look at them.
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).view(pa.string())], ["record"])

    # After every record, the line separator writes the two line ends that the format asks for.
    pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")).join(
        revisits, ["page_id", "digest"], "left").mapInArrow(
        write, "record string").write.option("lineSep", END.decode()).option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(path)


def _number(urn: str | None) -> int | None:
    found = re.match(r"<urn:page:(-?\d+):", urn or "")
    return int(found[1]) if found else None


SEGMENT_SCHEMA = ("page_id bigint, kind string, digest string, refers_to bigint, stored_length bigint, "
                  "number int, total bigint, block binary, origin string")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SEGMENT_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.string()]
    for batch in batches:
        for content in batch.column(0):
            data = content.as_py()
            if data[:2] == b"\x1f\x8b":
                member = zlib.decompressobj(31)
                first = member.decompress(data)
                # An archive may have one compressed member for each record.
                data = gzip.GzipFile(fileobj=io.BytesIO(data)).read() if member.unused_data else first
            rows = []
            for fields, block in parse_records(data):
                whole = lambda key: int(fields[key]) if key in fields else None
                origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
                rows.append((
                    _number(origin), fields["warc-type"],
                    fields.get("warc-payload-digest", "").partition(":")[2] or None, _number(fields.get("warc-refers-to")),
                    whole("payload-length"), whole("warc-segment-number"), whole("warc-segment-total-length"), block,
                    origin if "warc-segment-number" in fields else None))
            for i in range(0, len(rows), 500):
                columns = zip(*rows[i : i + 500], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = 4
    for batch in batches:
        out = []
        for kind, parts, total in zip(batch["kind"], batch["parts"], batch["total"], strict=True):
            if kind.as_py() == "revisit":
                out.append(None)
                continue
            parts = parts.as_py()
            block = b"".join(p["block"] for p in parts)
            if len(parts) > 1 and (total.as_py() != len(block) or [p["number"] for p in parts] != list(range(1, len(parts) + 1))):
                raise ValueError("segments of a record are missing or have another total length")
            head, _, body = block.partition(END)
            out.append(dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(at + 1)), pa.array(out, pa.binary())],
            ["page_id", "kind", "digest", "refers_to", "stored_length", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives of folder ``path``: page_id, kind (response or revisit), digest,
    refers_to, stored_length (of a revisit's payload) and payload (null for a revisit).

    Each archive file is read by one task. Only segmented records are shuffled. Records that were
    written several times come back as often. Those that ``write_archives`` did not write have a null page_id.
    """
    ship_package(spark)
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, SEGMENT_SCHEMA)
    part = F.struct("number", "block")
    alone = records.where("number is null").select(
        "page_id", "kind", "digest", "refers_to", "stored_length", F.array(part).alias("parts"), "total")
    joined = records.where("number is not null").groupBy("page_id", "origin").agg(
        F.lit("response").alias("kind"), F.max("digest").alias("digest"), F.max("refers_to").alias("refers_to"),
        F.max("stored_length").alias("stored_length"), F.sort_array(F.collect_list(part)).alias("parts"),
        F.max("total").alias("total"), F.count(F.when(F.col("number") == 1, 1)).alias("times")).select(
        "page_id", "kind", "digest", "refers_to", "stored_length", F.array_distinct("parts").alias("parts"), "total",
        F.explode(F.sequence(F.lit(1), F.greatest("times", F.lit(1)))).alias("copy")).drop("copy")
    return alone.union(joined).mapInArrow(
        _payloads, "page_id bigint, kind string, digest string, refers_to bigint, stored_length bigint, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of ``pages`` to archives and report, per page, what reading them back gives."""
    path = new_output_dir(spark, "archives")
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    return read_archives(spark, path).select(
        "page_id", F.coalesce(F.octet_length("payload"), "stored_length").cast("bigint").alias("payload_bytes"),
        F.when(F.col("kind") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("kind").alias("record_type"), "refers_to")
