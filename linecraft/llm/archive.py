"""Content-addressed web archive.

WARC records are stored in two tables. ``payloads`` holds each distinct payload
once, under its SHA-256 digest; ``records`` holds the exact header of every
record and the digest of its payload. A join puts any record together again,
byte for byte, and checks the payload against its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.session import fresh_dir


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32 (RFC 4648), 40 bits at a time."""
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                  body: str = "html", least_shared: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page to the new folder ``folder``.

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with the
    smallest id becomes a response and the others revisits that refer to it; smaller
    payloads are all responses. A null body is empty, null ids come last, and a null
    address is written as ``about:blank``. Pages that repeat get a record each. ``date``
    is the time of capture (UTC) that the records state; a fixed one makes reruns agree.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("page"), F.coalesce(F.col(url), F.lit("about:blank")).alias("url"),
                        payload.alias("payload")) \
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))

    # One payload for each digest leaves every task, and one stays.
    rows.groupBy("digest").agg(F.first("payload").alias("payload")) \
        .write.option("compression", "zstd").parquet(f"{folder}/payloads")

    rows.select("page", "url", "digest", F.octet_length("payload").cast("bigint").alias("n_bytes"),
                base32(F.sha1("payload")).alias("sha1"), F.monotonically_increasing_id().alias("row")) \
        .write.parquet(f"{folder}/listing")
    listing = spark.read.parquet(f"{folder}/listing")
    first = listing.filter(F.col("n_bytes") >= least_shared).groupBy("digest").agg(
        F.min(F.struct(F.col("page").isNull().alias("no_page"), "page", "row", "url")).alias("first")) \
        .checkpoint()
    # Both sides are plain tables here, so Spark can split the rows of a payload
    # that very many pages share.
    joined = listing.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))

    def record_id(page: Column, row: Column) -> Column:
        name = F.md5(F.concat_ws("/", page.cast("string"), row.cast("string")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
            name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))

    def line(name: str, value: Column | str) -> Column:
        value = F.lit(value) if isinstance(value, str) else value.cast("string")
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page"), F.col("row"))),
        line("WARC-Date", date), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            line("WARC-Refers-To", record_id(F.col("first.page"), F.col("first.row"))),
            line("WARC-Refers-To-Target-URI", F.col("first.url")))).otherwise(""),
        line("Content-Type", "text/html; charset=utf-8"), line("Content-Length", F.col("n_bytes")),
        F.lit("\r\n"))
    joined.select("page", F.when(revisit, F.col("first.page")).alias("refers_to"),
                  header.cast("binary").alias("header"), "digest") \
        .write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, put together again.

    ``header`` and ``payload`` are the exact bytes; a revisit has the payload that it
    shares. A stored payload that no longer fits its digest stops the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")) \
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary"))
    return spark.read.parquet(f"{folder}/records") \
        .join(payloads.select("digest", sound.alias("payload")), "digest")


def record_bytes() -> Column:
    """The record as it stands in a WARC file: header, payload and two line ends."""
    return F.concat("header", "payload", F.lit(b"\r\n\r\n"))


def header_field(name: str) -> Column:
    """A field of the record's header; null if it has none."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def archive_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's ``pages``, read all records back and describe them."""
    place = fresh_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), place)
    return read_archive(spark, place).select(
        F.col("page").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), "refers_to",
        header_field("WARC-Target-URI").alias("url"), header_field("WARC-Record-ID").alias("record_id"))
