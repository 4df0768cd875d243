"""Web captures as WARC files, and their way back into rows.

A capture is written as a request, a response (or a revisit of a response
with the same payload) and a metadata record. Reading puts the records of a
capture together through the ids they say they are concurrent to, wherever in
the archive they lie.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always written in full.
REVISIT_BYTES = 1000
#: Keeps a file small enough to be read by one task.
CAPTURES_PER_FILE = 2000

_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("type", pa.string()),
        ("concurrent_to", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
    ]
)
_RECORD_DDL = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string,"
    " payload_digest string, payload_bytes bigint, fields map<string, string>"
)


def _record_id(kind: str, *parts: Column) -> Column:
    """A name-based id, so that other records can refer to it before it is written."""
    digest = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *parts)).cast("binary"))
    cuts = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(digest, a, n) for a, n in cuts)), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """Bytes of one record as text; headers without a value are left out."""
    named = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *named, length), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, captures_per_file: int = CAPTURES_PER_FILE) -> None:
    """Write one capture for each row of (page_id, url, html) into folder ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the largest page_id holds the payload and the others refer to it.
    Null html is an empty payload. Rows with the same page_id and url are the
    same capture.
    """
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", uri.alias("url"), payload.alias("html")).withColumns(
        {"digest": F.sha1(F.col("html").cast("binary")), "response_id": _record_id("response", F.col("page_id"), F.col("url"))}
    )
    holders = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.max_by("response_id", F.struct("page_id", "url")).alias("holder"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(holders, "digest", "left").withColumn(
        "refers_to", F.when(F.col("holder") != F.col("response_id"), F.col("holder"))
    )
    revisit = F.col("refers_to").isNotNull()
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": date, "WARC-Target-URI": F.when(F.col("url") != "", F.col("url"))}
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    response = _record(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("response_id"),
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.col("refers_to"),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(revisit, head).otherwise(F.concat(head, F.col("html"))),
    )
    beside = lambda kind, content: {
        "WARC-Type": F.lit(kind),
        "WARC-Record-ID": _record_id(kind, F.col("page_id"), F.col("url")),
        **common,
        "WARC-Concurrent-To": F.col("response_id"),
        "Content-Type": F.lit(content),
    }
    request = _record(
        beside("request", "application/http; msgtype=request"),
        F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))
    metadata = _record(beside("metadata", "application/warc-fields"), about)
    # The writer ends every row with a line break: the last one of a record.
    capture = F.concat(request, response, metadata)
    rows.select(F.substring(capture, F.lit(1), F.length(capture) - 1)).write.option("compression", "gzip").option(
        "maxRecordsPerFile", captures_per_file
    ).text(path)


def _unzipped(content: bytes) -> bytes:
    """The bytes of a file, which may be gzip members one after another."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content) + member.flush())
        content = member.unused_data
    return b"".join(parts) if parts else content


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of a WARC file; blocks are found by their stated length."""
    data, at = _unzipped(content), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        first, at = end + 4, end + 4 + int(head["content-length"])
        kind, block = head["warc-type"], memoryview(data)[first:at]
        found = {
            "record_id": head["warc-record-id"],
            "type": kind,
            "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"),
            "target_uri": head.get("warc-target-uri"),
            "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None,
        }
        if kind == "response":
            payload = block[data.index(b"\r\n\r\n", first, at) + 4 - first :]
            found |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
        elif head.get("content-type") == "application/warc-fields":
            fields = (line.partition(":") for line in bytes(block).decode("utf-8", "replace").splitlines())
            found["fields"] = [(k.strip(), v.strip()) for k, _, v in fields if k.strip()]
        yield found


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all WARC files in folder ``path``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(parse_records(content.as_py())), _RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and structs request, response, metadata.

    A record belongs to the one it is concurrent to, or to itself. What a
    capture lacks is null; of records repeated in the archive one stays.
    """
    fields = [c for c in records.columns if c not in ("concurrent_to",)]
    of = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), F.struct(*fields)), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")
    )


def capture_payloads(captures: DataFrame) -> DataFrame:
    """page_id, payload size and digest, record type and the page referred to."""
    page = F.element_at("metadata.fields", "page-id").cast("long")
    rows = captures.select(
        "capture_id",
        page.alias("page_id"),
        F.col("response.payload_bytes").alias("own_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("holder"),
    ).checkpoint()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    whole = rows.where("holder IS NULL").select(
        "page_id", F.col("own_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")
    )
    held = rows.where("record_type = 'response'").select(
        F.col("capture_id").alias("holder"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("payload_bytes")
    )
    return whole.unionByName(rows.where("holder IS NOT NULL").join(held, "holder", "left").select(*columns))
