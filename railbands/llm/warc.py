"""A content-addressed web archive: payloads stored once, record headers stored apart.

An archive is a folder with two tables.  ``payloads`` holds the bytes of every different payload once, under
its SHA-256 digest.  ``headers`` holds the exact WARC header block of every record and the digest of its
payload.  Joining the two gives back the original records; each payload is hashed anew and must match.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import stored
from railbands.session import new_work_dir
from railbands.sources.tables import read_table

REVISIT_BYTES = 1000
LINE_END = "\r\n"


def record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def header_block(fields: dict[str, Column]) -> Column:
    """The header of a WARC record; a field whose value is NULL is left out, and line breaks in values are escaped."""
    lines = [F.lit("WARC/1.1" + LINE_END)]
    for name, value in fields.items():
        clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(LINE_END)), F.lit("")))
    return F.concat(*lines, F.lit(LINE_END))


def header_field(header: Column, name: str) -> Column:
    """The value of a header field, or NULL."""
    value = F.regexp_extract(header, f"{LINE_END}{name}: ([^{LINE_END}]*)", 1)
    return F.when(F.contains(header, F.lit(f"{LINE_END}{name}: ")), value)


def write_archive(records: DataFrame, path: str, written: str, id_col: str = "page_id", uri_col: str = "url",
                  body_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``records`` to the new folder ``path``.

    Of records with equal payloads of at least ``revisit_bytes``, the one with the largest id is a response and
    the others are revisits that refer to it; smaller payloads are always responses.  A NULL body is an empty
    payload, a NULL address is left out of the header, a NULL id never names a response while another id exists.
    Repeated rows become repeated records.  ``written`` is the date in the headers.
    """
    body = F.coalesce(F.encode(F.col(body_col).cast("string"), "UTF-8"), F.lit(b""))
    rows = records.select(F.col(id_col).cast("bigint").alias("record_id"), F.col(uri_col).cast("string").alias("uri"),
                          body.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Equal payloads are reduced inside each task before they are shuffled.
    rows.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")
    slim = stored(rows.select("record_id", "uri", "digest", F.octet_length("payload").cast("bigint").alias("size")), "records")
    large = F.col("size") >= revisit_bytes
    # Both sides of the join are stored, so Spark can split a digest that very many records share.
    last = stored(slim.where(large).groupBy("digest").agg(F.max("record_id").alias("original")), "responses")
    known = slim.where(large).join(last, "digest", "left").unionByName(slim.where(~large).withColumn("original", F.lit(None).cast("bigint")))
    revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    header = header_block({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_name(F.col("record_id")),
        "WARC-Date": F.lit(written),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, record_name(F.col("original"))),
        "Content-Length": F.when(revisit, "0").otherwise(F.col("size").cast("string"))})
    known.select("record_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, header, payload)`` of every record, revisits with the payload of the record they refer to.

    Reading fails if a stored payload does not have the digest that it is stored under.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    whole = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = payloads.select("digest", F.when(whole, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")).alias("payload"))
    return spark.read.parquet(f"{path}/headers").join(checked, "digest").select("record_id", "header", "payload")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record: its payload, its type and what it refers to."""
    path = new_work_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), path, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    number = lambda name: F.regexp_extract(header_field(F.col("header"), name), r"<urn:record:(-?\d+)>", 1).cast("bigint")
    return read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), header_field(F.col("header"), "WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"))
