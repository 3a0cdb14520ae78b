"""Web archives in WARC format: writing, reading, and storing equal payloads once.

An archive is a folder of gzip-compressed WARC files. A record with the payload
of another is stored as a revisit record, which has headers and refers to the
record that holds the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Smaller payloads are stored again: a reference would save little.
MIN_SHARED_BYTES = 1000
# Bounds the size of a file, which one task reads.
RECORDS_PER_FILE = 10_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END = "\r\n"
_FIELDS = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    "WARC-Target-URI": "uri",
    "WARC-Date": "date",
    "WARC-Refers-To": "refers_to",
    "WARC-Payload-Digest": "payload_digest",
}
HEADERS = ", ".join(f"{name} string" for name in _FIELDS.values()) + ", payload_bytes long"


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as WARC files into a new folder.

    ``records`` has the columns record_id (a URI), record_type (response or
    revisit), uri, date (ISO 8601), refers_to, payload_digest (hex SHA-1) and
    payload (string or binary; NULL counts as empty). NULL fields are left out.
    Revisit records are written without their payload.
    """

    def field(name: str, value: Column) -> Column:
        # A line break in a value would end the header.
        clean = F.regexp_replace(value, r"[\r\n]+", " ")
        return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_END)), F.lit(""))

    revisit = F.col("record_type") == "revisit"
    payload = F.when(revisit, "").otherwise(F.coalesce(F.col("payload").cast("string"), F.lit("")))
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}"), payload)
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")),
        field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
    )
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(_END * 2))
    (
        records.select(header.alias("header"), block.alias("block"))
        .select(F.concat("header", length, "block"))
        .write.option("lineSep", _END * 2)  # two line breaks end a record
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files in a folder.

    Returns the headers of each record, the size of its payload and, if asked
    for, the payload. A payload that does not have its record's digest raises
    an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in parse_records(content.as_py()):
                    size += record["payload_bytes"]
                    rows.append(record if payloads else record | {"payload": None})
                    if size > 8_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = [(name, pa.string()) for name in _FIELDS.values()]
    schema = pa.schema([*names, ("payload_bytes", pa.int64()), *([("payload", pa.binary())] * payloads)])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, HEADERS + ", payload binary" * payloads)


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, compressed or not, as dictionaries."""
    raw = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        payload = block
        if fields.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        record = {own: fields.get(name.lower()) for name, own in _FIELDS.items()}
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        digest = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        if record["record_type"] == "response" and digest != (found := hashlib.sha1(payload).hexdigest()):
            if digest:
                raise ValueError(f"the payload of {record['record_id']} has the digest {found}, not {digest}")
            digest = found
        yield record | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def payload_holders(headers: DataFrame, order: Column, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(payload_digest, holder) for payloads of at least ``min_bytes`` bytes that several responses have.

    The response with the largest ``order`` holds the payload. Only headers are
    shuffled, and those of one payload are merged before.
    """
    return (
        headers.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes))
        .groupBy("payload_digest")
        .agg(F.max(F.struct(order.alias("order"), "record_id")).alias("last"), F.count("*").alias("uses"))
        .where("uses > 1")
        .select("payload_digest", F.col("last.record_id").alias("holder"))
    )


def deduplicate_archive(spark: SparkSession, source: str, target: str, order: Column, min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write the records of one archive into another that holds each large payload once.

    Responses that do not hold their payload become revisits of the one that
    does; see :func:`payload_holders`. Repeated records of the holder all stay.
    """
    holders = payload_holders(read_archive(spark, source, payloads=False), order, min_bytes)
    shared = (F.col("record_type") == "response") & F.col("holder").isNotNull() & (F.col("holder") != F.col("record_id"))
    records = read_archive(spark, source).join(holders, "payload_digest", "left").withColumn("shared", shared)
    write_archive(
        records.withColumn("record_type", F.when(F.col("shared"), "revisit").otherwise(F.col("record_type")))
        .withColumn("refers_to", F.when(F.col("shared"), F.col("holder")).otherwise(F.col("refers_to"))),
        target,
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Give revisit records the payload size of the response they refer to.

    Records are joined by payload digest; a revisit whose response is not in
    the archive gets a NULL size.
    """
    originals = headers.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("full_bytes"))
    return headers.join(originals, "payload_digest", "left").withColumn(
        "payload_bytes", F.when(F.col("record_type") == "revisit", F.col("full_bytes")).otherwise(F.col("payload_bytes"))
    ).drop("full_bytes")
