"""Web pages in compressed WARC files, written and read by Spark on any of its file systems.

A payload over ``SEGMENT_BYTES`` is stored as a record and its continuations,
one row for each record identifier and segment number, so no step needs room
for a second copy of a long page. Its digest is carried from segment to
segment. Pages with the same payload are stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from streamhealth.llm.graph import salted_lookup

SEGMENT_BYTES = 1 << 16
# What the WARC standard calls revisits that were recognised by their payload's digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"


@dataclass
class Archive:
    """A folder of WARC files; ``mark`` is the identifier that every record starts with."""

    path: str
    mark: str

    @property
    def opening(self) -> str:
        return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{self.mark}>\r\n"


def base32(digest: Column) -> Column:
    """Upper-case base32 of binary digests, as WARC headers spell them."""

    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if d is None else base64.b32encode(d).decode() for d in batch.to_pylist()], pa.string())

    return arrow_udf(spell, "string")(digest)


def responses(pages: DataFrame) -> DataFrame:
    """``pages`` (``id, digest, ...``) with ``refers_to``, the largest id that has the same digest.

    Copies of a payload may be a third of all pages: they are counted before
    they move, and look up the result in salted groups.
    """
    largest = pages.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return salted_lookup(pages, "digest", largest.drop("n"), "id")


def write_pages(
    pages: DataFrame,
    id: str,
    url: str,
    html: str,
    path: str,
    segment_bytes: int = SEGMENT_BYTES,
    captured: dt.datetime | None = None,
) -> Archive:
    """Write a WARC record for every row; null html is an empty payload.

    Of equal payloads, the row with the largest id is the response; the others
    are revisits that refer to it. Line ends in a URL are percent-encoded.
    ``captured`` (with a time zone) dates all records, by default the time of
    writing. An empty table gives an archive without records.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    archive = Archive(path, str(uuid.uuid4()))
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = responses(rows.withColumn("digest", F.unhex(F.sha1("payload"))))
    same = F.coalesce(F.col("refers_to").eqNullSafe(F.col("id")), F.lit(True)) | F.col("refers_to").isNull()
    rows = rows.withColumn("revisit", ~same).withColumn("length", F.octet_length("payload"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("length").cast("string"),
        F.lit(END),
    )
    last = F.when(F.col("revisit"), 0).otherwise(F.greatest(F.ceil(F.col("length") / segment_bytes), F.lit(1)) - 1)
    rows = rows.withColumns({"last": last.cast("int"), "spelled": base32(F.col("digest"))})
    rows = rows.withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("last"))))
    first = F.col("segment") == 0
    part = F.when(F.col("revisit"), F.lit(b"")).otherwise(
        F.substring("payload", F.col("segment") * segment_bytes + 1, F.lit(segment_bytes))
    )
    block = F.when(first, F.concat(http.cast("binary"), part)).otherwise(part)
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")

    def header(key: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
        return line if when is None else F.when(when, line).otherwise("")

    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    rows = rows.withColumn("block", block)
    head = F.concat(
        F.lit(archive.opening),
        header("WARC-Type", kind),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), name, F.lit(":"), F.col("segment").cast("string"), F.lit(">"))),
        header("WARC-Date", F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        header("WARC-Target-URI", address),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("spelled"))),
        header("WARC-Profile", F.lit(SAME_PAYLOAD), F.col("revisit")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(":0>")), F.col("revisit")),
        header("WARC-Segment-Number", (F.col("segment") + 1).cast("string"), F.col("last") > 0),
        header("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:page:"), name, F.lit(":0>")), ~first),
        header("WARC-Segment-Total-Length", F.col("length").cast("string"), (F.col("last") > 0) & (F.col("segment") == F.col("last"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    # A record ends with two line ends: what Spark's writer puts after every row.
    rows.select(F.concat(head.cast("binary"), F.col("block")).cast("string").alias("value")).write.text(
        path, compression="gzip", lineSep=END
    )
    return archive


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record and continuation: ``header`` text and ``block`` bytes."""
    # Files are cut where a record starts; no payload can hold this archive's own mark.
    raw = spark.read.option("lineSep", END + archive.opening).text(archive.path)
    value = F.col("value")
    # The first record of a file still has its opening, the last one its end.
    value = F.when(value.startswith(archive.opening), F.substring(value, len(archive.opening) + 1, F.lit(1 << 30))).otherwise(value)
    records = raw.select(value.alias("value"))
    records = records.withColumn("header", F.substring_index("value", END, 1))
    start = F.octet_length("header") + len(END) + 1
    length = F.regexp_extract("header", r"(?s).*\r\nContent-Length: (\d+)", 1).cast("int")
    return records.select("header", F.substring(F.col("value").cast("binary"), start, length).alias("block"))


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", rf"(?:^|\r\n){name}: {pattern}", 1)
    return F.when(found != "", found)


def read_pages(spark: SparkSession, archive: Archive) -> DataFrame:
    """One row for each page: ``id`` (text), ``url``, ``record_type``, ``refers_to``, ``payload_bytes``
    and ``payload_digest``.

    Bytes and digest of responses are taken from the stored payload itself.
    Segments of long payloads meet in order, and their digest is updated one by one.
    """
    records = read_records(spark, archive).select(
        F.coalesce(_field("WARC-Record-ID", r"<urn:page:(.*?):\d+>"), F.lit("")).alias("id"),
        _field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        _field("WARC-Type", r"(\w+)").alias("record_type"),
        _field("WARC-Refers-To", r"<urn:page:(.*?):0>").alias("refers_to"),
        _field("WARC-Segment-Number", r"(\d+)").cast("int").alias("segment"),
        _field("WARC-Payload-Digest", r"sha1:(\w+)").alias("stated"),
        "block",
    )
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    after = F.octet_length(http) + len(END) + 1
    first = F.coalesce(F.col("segment"), F.lit(1)) == 1
    body = F.when(first, F.substring("block", after, F.lit(1 << 30))).otherwise(F.col("block"))
    told = F.when(first, F.regexp_extract(http, r"Content-Length: (\d+)", 1)).cast("long")
    records = records.withColumns({"body": body, "told": told}).drop("block")
    whole = records.where("segment is null").select(
        "id",
        "url",
        "record_type",
        "refers_to",
        F.when(F.col("record_type") == "revisit", F.col("told")).otherwise(F.octet_length("body")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("stated")).otherwise(base32(F.unhex(F.sha1("body")))).alias("payload_digest"),
    )
    parts = records.where("segment is not null").select("id", "stated", "segment", "url", "record_type", "refers_to", "body")
    parts = parts.repartition("id", "stated").sortWithinPartitions("id", "stated", "segment")
    joined = parts.mapInArrow(
        join_segments, "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
    )
    return whole.unionByName(joined)


def join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes and digests of payloads whose segments come one after the other."""
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]
    page, size, digest, done = None, 0, None, []

    def finished() -> tuple:
        return (*page, size, base64.b32encode(digest.digest()).decode())

    for batch in batches:
        columns = [batch.column(c) for c in ("id", "url", "record_type", "refers_to", "segment", "body")]
        for i in range(batch.num_rows):
            *record, segment, body = (c[i].as_py() for c in columns)
            if segment == 1:
                if page:
                    done.append(finished())
                page, size, digest = record, 0, hashlib.sha1()
            size += len(body)
            digest.update(body)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*done)) or [[]] * 6, kinds)], names=names)
        done = []
    if page:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(finished(), kinds)], names=names)
