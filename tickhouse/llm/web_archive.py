"""Content-addressed WARC archive.

An archive is two tables in one folder. ``payloads`` holds the bytes of every distinct payload
once, under its SHA-256 digest; ``headers`` holds the exact header block of every record. A join on
the digest gives back the original records, and :func:`write_warc_files` turns them into standard
WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads of at least this many bytes are archived as one response and revisits of it.
REVISIT_FROM_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:record:"
LINE_END = "\r\n"


def _header(date: str, from_bytes: int) -> Column:
    """The header block of a record with ``record_id``, ``uri``, ``digest``, ``payload_bytes`` and ``response_id``."""
    revisit = (F.col("payload_bytes") >= from_bytes) & (F.col("record_id") != F.col("response_id"))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_URN}"), F.col(c).cast("string"), F.lit(">"))
    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("record_id")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("response_id"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, "0").otherwise(F.col("payload_bytes").cast("string"))),
    ]
    return F.concat(F.concat_ws(LINE_END, *lines), F.lit(LINE_END * 2))


def write_archive(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = REVISIT_FROM_BYTES) -> None:
    """Archive ``records`` (``record_id`` whole number, ``uri`` string, ``payload`` binary) in a new ``folder``.

    Of records with equal payloads of at least ``revisit_from`` bytes, the one with the smallest
    ``record_id`` is a response and the others are revisits of it; shorter payloads are always
    responses. A null payload counts as empty and a null ``uri`` leaves its header line out. Line
    breaks in a ``uri`` are percent-encoded. Payloads are grouped by digest and bytes, so two
    payloads would be stored even if their digests were equal; reading would then report them.
    """
    rows = records.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    payloads = rows.groupBy("digest", "payload").agg(F.min("record_id").alias("response_id"))
    payloads.write.parquet(f"{folder}/payloads")
    first = records.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "response_id")
    headers = rows.select("record_id", "uri", "digest", F.length("payload").cast("long").alias("payload_bytes")).join(first, "digest")
    headers.select("record_id", "digest", _header(date, revisit_from).alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, one row each.

    ``record_id``, ``record_type``, ``refers_to``, ``uri`` and ``payload_digest`` come from the
    header; ``payload`` is the full payload, also for revisits, and ``payload_bytes`` its length.
    A stored payload that no longer has its digest stops the read with an error.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("found"))
    sound = F.when(F.col("found") == F.col("digest"), F.col("found")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    field = lambda name, pattern: F.nullif(F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))
    return spark.read.parquet(f"{folder}/headers").join(payloads.withColumn("found", sound), "digest").select(
        "record_id",
        field("WARC-Type", "([^\r]*)").alias("record_type"),
        field("WARC-Refers-To", f"<{RECORD_URN}([^>]*)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI", "([^\r]*)").alias("uri"),
        F.col("found").alias("payload_digest"),
        "payload_bytes",
        "payload",
        "header",
    )


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write records read from an archive as standard WARC files, one per partition.

    A WARC record is its header block, its content and two line ends; the last are what the text
    writer puts after each value. Revisits have no content of their own.
    """
    content = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), content)
    records.select(record.cast("string").alias("value")).write.option("lineSep", LINE_END * 2).text(folder)
