"""WARC archives written and read by Spark, with payloads as rows of bounded chunks.

A payload longer than a chunk is written as a first record and continuation records,
the segments that the WARC format provides for it. Reading gives a chunk table: one row per
record, with its position among the payload's chunks. Digests are carried from chunk to chunk, so neither
side ever holds a whole archive, and reading never holds a whole payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table
from linetally.session import scratch_path

CHUNK_BYTES = 1 << 16
LEAST_REVISIT_BYTES = 1000
VERSION = "WARC/1.1"
BREAK = "\r\n\r\n"
SEPARATOR = f"{BREAK}{VERSION}\r\n"
PAYLOADS = (
    "record_id BIGINT, record_type STRING, refers_to BIGINT, payload_bytes BIGINT, payload_digest STRING, "
    "intact BOOLEAN"
)


def _header(name: str, value: F.Column) -> F.Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def archive_records(
    df: DataFrame, id_column: str, payload_column: str, uri_column: str, chunk_bytes: int = CHUNK_BYTES,
    least_bytes: int = LEAST_REVISIT_BYTES,
) -> DataFrame:
    """One WARC record per row, as its id, ``chunk`` and ``record`` (text without the final line breaks).

    Of equal payloads with at least ``least_bytes`` bytes, that with the largest id is
    the response and the others revisit it without repeating the payload. Only ids and digests are
    grouped. A NULL payload is an empty one. Ids must not be NULL, and rows with such an id are left out;
    equal rows give equal records.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("record_id"), payload.alias("payload"),
        F.regexp_replace(F.coalesce(F.col(uri_column), F.lit("")), r"[\r\n]", "%0A").alias("uri"),
        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    latest = (
        rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
            F.max("record_id").alias("response"), F.min("record_id").alias("earliest"))
        .where("response != earliest").drop("earliest").withColumnRenamed("digest", "repeated")
    )
    ids = rows.where(F.col("bytes") >= least_bytes).select("record_id", "digest").join(
        latest, F.col("digest") == F.col("repeated")).where("record_id != response")
    revisits = ids.groupBy(F.col("record_id").alias("revisit_id"), F.col("digest").alias("revisit_digest")).agg(
        F.first("response").alias("refers_to"))
    rows = rows.join(revisits, (F.col("record_id") == F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    # No block may hold the first line of a record whole, since readers cut files there.
    parts = F.expr(r"if(contains(cast(stored as string), 'WARC/1.1\r\n'), "
                   r"split(cast(stored as string), '(?<=WARC/1)(?=[.]1\r\n)'), array(cast(stored as string)))")
    chunks = F.expr(
        f"flatten(transform(parts, p -> transform(sequence(0, cast(greatest(octet_length(p) - 1, 0) div {chunk_bytes} as int)), "
        f"k -> substring(cast(p as binary), k * {chunk_bytes} + 1, {chunk_bytes}))))")
    rows = rows.withColumn("stored", stored).withColumn("parts", parts).select(
        "record_id", "uri", "digest", "bytes", "refers_to", F.posexplode(chunks).alias("chunk", "block"))
    first = F.concat(
        _header("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        F.when(F.col("refers_to").isNull(), "").otherwise(F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            _header("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("refers_to"), F.lit(">"))))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))))
    more = F.concat(F.lit("WARC-Type: continuation\r\n"), _header(
        "WARC-Segment-Origin-ID", F.concat(F.lit("<urn:record:"), F.col("record_id"), F.lit(">"))))
    record = F.concat(
        F.lit(f"{VERSION}\r\n"), F.when(F.col("chunk") == 0, first).otherwise(more),
        _header("WARC-Record-ID", F.concat(
            F.lit("<urn:record:"), F.col("record_id"), F.when(F.col("chunk") == 0, "").otherwise(F.concat(F.lit(":"), F.col("chunk"))),
            F.lit(">"))),
        _header("WARC-Segment-Number", F.col("chunk") + 1), _header("WARC-Target-URI", F.col("uri")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z\r\n"), _header("X-Payload-Length", F.col("bytes")),
        _header("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    return rows.select("record_id", "chunk", F.concat(record.cast("binary"), F.col("block")).cast("string").alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Writes the records as gzipped WARC files, one per task, in a folder that must not exist yet."""
    records.select("record").write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives: a row per record with its headers' values and its part of the payload.

    ``record_id`` is that of the payload's first record and ``chunk`` counts from 0.
    """
    def header(name: str) -> F.Column:
        return F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1)

    def number(name: str, column: F.Column) -> F.Column:
        return F.regexp_extract(column, r"<urn:record:(\d+)", 1).try_cast("bigint").alias(name)

    raw = spark.read.option("lineSep", SEPARATOR).text(path).where("value != ''")
    head = F.concat(F.lit("\r\n"), F.substring_index("value", BREAK, 1))
    kind = header("WARC-Type")
    return raw.withColumn("head", head).select(
        number("record_id", F.when(kind == "continuation", header("WARC-Segment-Origin-ID")).otherwise(header("WARC-Record-ID"))),
        (header("WARC-Segment-Number").cast("int") - 1).alias("chunk"), kind.alias("record_type"),
        number("refers_to", header("WARC-Refers-To")),
        header("X-Payload-Length").cast("bigint").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + F.lit(3), header("Content-Length").cast("int")).alias("block"),
    )


def _digested(chunks: Iterator[Row]) -> Iterator[tuple[int, int, str]]:
    """Length and digest of each payload whose chunks follow one another in order, a chunk at a time."""
    for record, rows in groupby(chunks, key=lambda row: row.record_id):
        digest, size = hashlib.sha1(), 0
        for row in rows:
            digest.update(row.block)
            size += len(row.block)
        yield record, size, digest.hexdigest()


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per payload or revisit in the archives, columns as in ``PAYLOADS``.

    ``payload_bytes`` and ``payload_digest`` are those of the payload as read; for revisits, which
    carry none, those of the payload they refer to. ``intact`` tells whether they agree
    with the archive's headers. Only payloads of several chunks are shuffled, to bring
    their chunks in order, and these go through Python in small batches of rows.
    """
    chunks = read_chunks(spark, path)
    whole = (F.octet_length("block") == F.col("payload_bytes")) | (F.col("record_type") == "revisit")
    long = chunks.where(~whole).repartition("record_id").sortWithinPartitions("record_id", "chunk")
    long = spark.createDataFrame(
        long.select("record_id", "block").rdd.mapPartitions(_digested), "long_id BIGINT, found_bytes BIGINT, found_digest STRING")
    firsts = chunks.where("chunk = 0").withColumn("whole", whole).withColumn(
        "own_digest", F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha1("block")))
    split = firsts.where("NOT whole").drop("block").join(long, F.col("record_id") == F.col("long_id")).select(
        "record_id", "record_type", "refers_to", F.col("found_bytes").alias("payload_bytes"),
        F.col("found_digest").alias("payload_digest"),
        ((F.col("found_bytes") == F.col("payload_bytes")) & (F.col("found_digest") == F.col("payload_digest"))).alias("intact"))
    return firsts.where("whole").select(
        "record_id", "record_type", "refers_to", "payload_bytes", F.col("own_digest").alias("payload_digest"),
        (F.col("own_digest") == F.col("payload_digest")).alias("intact")).unionByName(split)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages in the shared checkpoint folder and reads them back."""
    path = scratch_path(spark, "archives")
    write_archives(archive_records(read_table(spark, tables_dir, "pages"), "page_id", "html", "url"), path)
    return read_payloads(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
