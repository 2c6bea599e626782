"""Web archives as chunked record tables.

A page becomes one or more WARC records: a payload above the chunk size is
written as a first record and numbered continuation records, so neither the
writer nor the reader ever needs a whole payload in one buffer.  Digests are
carried from chunk to chunk.  Spark's text writer puts the records into real
``.gz`` archives: the blank lines that end a record are its line separator.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from liftpulse.llm.store import saved, with_workers

CHUNK_CHARS = 1 << 18
LEAST_REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def payload_chunks(pages: DataFrame) -> DataFrame:
    """``(page_id, url, chunk, chunks, data)``: the payload of each page in order.

    A NULL payload counts as empty.  Text that looks like a record's first
    line is cut in two, so that it never stands whole in an archive.
    """
    html = F.coalesce("html", F.lit(""))
    pieces = F.split(html, r"(?<=WARC)(?=/1\.1)", -1)
    cut = F.flatten(F.transform(pieces, lambda p: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(p) - 1) / CHUNK_CHARS)).cast("int")),
        lambda i: p.substr(i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))))
    sized = F.when((F.octet_length(html) > CHUNK_CHARS) | F.contains(html, F.lit("WARC/1.1")), cut).otherwise(F.array(html))
    return (pages.where("page_id is not null").select("page_id", "url", sized.alias("all"))
            .select("page_id", "url", F.size("all").alias("chunks"), F.posexplode("all").alias("chunk", "data")))


def chunk_digests(chunks: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest)`` from chunks that follow one another."""
    with_workers(chunks.sparkSession)
    return chunks.select("page_id", "chunk", "chunks", F.col("data").cast("binary").alias("data")).mapInArrow(
        _digests, "page_id long, payload_bytes long, payload_digest string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, size = hashlib.sha1(), 0
    for batch in batches:
        done: list[tuple] = []
        for page, chunk, chunks, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                             batch.column(2).to_pylist(), batch.column(3)):
            data = data.as_buffer()
            if chunk == 0:
                digest, size = hashlib.sha1(), 0
            digest.update(data)
            size += data.size
            if chunk == chunks - 1:
                done.append((page, size, digest.hexdigest()))
        ids, sizes, digests = zip(*done) if done else ((), (), ())
        yield pa.record_batch({"page_id": pa.array(ids, pa.int64()), "payload_bytes": pa.array(sizes, pa.int64()),
                               "payload_digest": pa.array(digests, pa.string())})


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write ``pages (page_id, url, html)`` as gzip-compressed WARC files below ``path``.

    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one
    with the largest ``page_id`` is stored; the others become ``revisit``
    records that refer to it.  ``page_id`` must be unique; an empty table
    writes no record.  ``date`` (ISO 8601, UTC) defaults to now.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sums = saved(chunk_digests(payload_chunks(pages)), "payload-digests")
    kept = (sums.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest", "payload_bytes")
            .agg(F.max("page_id").alias("first")))
    plan = (sums.join(kept, ["payload_digest", "payload_bytes"], "left")
            .withColumn("first", F.when(F.col("first") != F.col("page_id"), F.col("first"))))
    rows = pages.select("page_id", "url", "html").join(plan, "page_id")
    rows = rows.withColumn("html", F.when(F.col("first").isNull(), F.col("html")))
    carried = payload_chunks(rows.withColumn("url", F.struct("url", "payload_digest", "payload_bytes", "first")))
    carried.select(_record(date).alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip").text(path)


def _record(date: str) -> Column:
    page, info, chunk = F.col("page_id").cast("string"), F.col("url"), F.col("chunk")
    revisit, several = info["first"].isNotNull(), F.col("chunks") > 1
    block = F.when(chunk == 0, F.concat(F.lit(HTTP_HEAD + RECORD_END), F.col("data"))).otherwise(F.col("data"))

    def uid(*parts: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), *parts, F.lit(">"))

    def line(name: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), value)
        return text if when is None else F.when(when, text)

    return F.concat(F.lit(VERSION), F.concat_ws(
        "\r\n",
        line("WARC-Type", F.when(revisit, "revisit").when(chunk > 0, "continuation").otherwise("response")),
        line("WARC-Record-ID", F.when(chunk == 0, uid(page)).otherwise(uid(page, F.lit(":"), chunk.cast("string")))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(info["url"], r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), info["payload_digest"])),
        line("WARC-Refers-To", uid(info["first"].cast("string")), revisit),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), revisit),
        line("WARC-Segment-Number", (chunk + 1).cast("string"), several),
        line("WARC-Segment-Origin-ID", uid(page), several & (chunk > 0)),
        line("WARC-Segment-Total-Length", (info["payload_bytes"] + len(HTTP_HEAD + RECORD_END)).cast("string"),
             several & (chunk == F.col("chunks") - 1)),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string"))), F.lit(RECORD_END), block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, kind, refers_to, chunk, last, digest, data)``: one row for each record."""
    text = spark.read.option("lineSep", RECORD_END + VERSION).text(path)
    head = F.substring_index("value", RECORD_END, 1)

    def field(name: str) -> Column:
        return F.regexp_extract(head, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)

    size = F.octet_length(head) + len(RECORD_END)
    block = F.substring(F.col("value").cast("binary"), size + 1, field("Content-Length").cast("int"))
    number = F.coalesce(F.nullif(field("WARC-Segment-Number"), F.lit("")).cast("int"), F.lit(1))
    http = len(HTTP_HEAD + RECORD_END)
    return text.where(F.length("value") > 0).select(
        F.regexp_extract(head, r"WARC-Record-ID: <urn:page:(-?\d+)", 1).cast("long").alias("page_id"),
        field("WARC-Type").alias("kind"),
        F.nullif(F.regexp_extract(head, r"WARC-Refers-To: <urn:page:(-?\d+)", 1), F.lit("")).cast("long").alias("refers_to"),
        (number - 1).alias("chunk"),
        ((field("WARC-Segment-Number") == "") | (field("WARC-Segment-Total-Length") != "")).alias("last"),
        field("WARC-Payload-Digest").alias("digest"),
        F.when(number == 1, F.substring(block, http + 1, 1 << 30)).otherwise(block).alias("data"))


def archive_summary(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the archives below ``path``.

    Sizes and digests are measured on the stored payloads; a revisit shows
    those of the record that it refers to.
    """
    with_workers(spark)
    measured = saved(read_archives(spark, path).mapInArrow(
        _measured, "page_id long, refers_to long, chunk int, chunks int, payload_bytes long, payload_digest string, data binary"),
        "stored-records")
    whole = measured.where("data is null")
    parted = measured.where("data is not null").repartition("page_id").sortWithinPartitions("page_id", "chunk")
    stored = (whole.where("refers_to is null").select("page_id", "payload_bytes", "payload_digest")
              .unionByName(chunk_digests(parted)))
    again = whole.where("refers_to is not null").select(F.col("page_id").alias("visit"), F.col("refers_to").alias("page_id"))
    return (stored.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
            .unionByName(stored.join(again, "page_id").select(
                F.col("visit").alias("page_id"), "payload_bytes", "payload_digest",
                F.lit("revisit").alias("record_type"), F.col("page_id").alias("refers_to"))))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of payloads that one record holds whole; parts of longer ones pass with their data."""
    for batch in batches:
        rows = []
        for page, kind, first, chunk, last, data in zip(*(batch.column(c) for c in (
                "page_id", "kind", "refers_to", "chunk", "last", "data"))):
            page, chunk, last = page.as_py(), chunk.as_py(), last.as_py()
            if kind.as_py() == "revisit":
                rows.append((page, first.as_py(), 0, 1, None, None, None))
            elif chunk == 0 and last:
                data = data.as_buffer()
                rows.append((page, None, 0, 1, data.size, hashlib.sha1(data).hexdigest(), None))
            else:
                rows.append((page, None, chunk, chunk + 1 if last else -1, None, None, data.as_py()))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.binary())
        columns = zip(*rows) if rows else ((),) * len(kinds)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[
            "page_id", "refers_to", "chunk", "chunks", "payload_bytes", "payload_digest", "data"])
