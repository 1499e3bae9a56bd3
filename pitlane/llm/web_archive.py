"""Content-addressed web archive.

An archive is a folder of two tables.  ``payloads`` holds every distinct
payload once under its SHA-256 address; ``records`` holds the exact header
bytes of every WARC record and the address of its payload.  Joining the two
gives back each record byte for byte.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.stored import input_columns
from pitlane.session import fresh_folder

_CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC payload digests write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column, url: Column, address: Column) -> Column:
    name = F.md5(F.to_json(F.struct(page.alias("p"), url.alias("u"), address.alias("a"))))
    cut = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL; line ends in values are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(name + ": "), clean, F.lit(_CRLF)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", least_revisit_bytes: int = 0,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` into a new ``folder``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id becomes the response (every one of them, should a
    row be repeated) and the others revisits of it; smaller payloads are always
    responses.  NULL ids sort last, and a NULL payload is an empty one.  A NULL
    URL leaves its header line out.  An empty table gives an empty archive.
    """
    rows = (input_columns(pages, page=id_col, url=url_col, payload=payload_col)
            .withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")))
            .withColumn("address", F.sha2("payload", 256)))
    (rows.groupBy("address").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    light = rows.select("page", "url", "address", F.octet_length("payload").alias("size"),
                        base32_sha1(F.col("payload")).alias("digest"))
    firsts = light.groupBy("address").agg(
        F.min(F.struct(F.col("page").isNull().alias("none"), "page", "url")).alias("first"))
    first = F.col("first")
    revisit = (F.col("size") >= least_revisit_bytes) & ~F.col("page").eqNullSafe(first["page"])
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"
                          "Content-Length: "), F.col("size").cast("string"), F.lit(_CRLF * 2))
    block = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    head = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page"), F.col("url"), F.col("address"))),
        _field("WARC-Date", F.lit(captured_at)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            _field("WARC-Refers-To", _record_id(first["page"], first["url"], F.col("address"))),
            _field("WARC-Refers-To-Target-URI", first["url"]),
            _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _field("X-Refers-To-Page", first["page"]))).otherwise(""),
        _field("X-Page", F.col("page")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", block), F.lit(_CRLF), "http")
    (light.join(firsts, "address").withColumn("revisit", revisit).withColumn("http", http)
     .select(head.cast("binary").alias("head"), "address")
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def _value(name: str) -> Column:
    """The value of a header line, NULL where the line is missing.  Only \\n ends a
    line, not the other line ends of Unicode, which a URL may hold."""
    found = F.regexp_extract("text", rf"(?md)^{name}: ([^\r\n]*)", 1)
    return F.when(F.contains("text", F.lit(f"\n{name}: ")), found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``record`` (its exact bytes), ``payload``
    (for revisits that of the response), and the fields of its header.  A
    payload that no longer has the digest it is filed under raises an error."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    whole = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    text = F.col("head").cast("string")
    return (spark.read.parquet(f"{folder}/records")
            .join(payloads.select("address", whole.alias("payload"),
                                  base32_sha1(F.col("payload")).alias("payload_digest")), "address")
            .withColumn("text", text)
            .select(_value("X-Page").alias("page"), _value("WARC-Target-URI").alias("url"),
                    _value("WARC-Type").alias("record_type"), _value("X-Refers-To-Page").alias("refers_to"),
                    F.concat("head", F.when(_value("WARC-Type") == "response", F.col("payload"))
                             .otherwise(F.lit(b"")), F.lit(b"\r\n\r\n")).alias("record"),
                    "payload", "payload_digest"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report what reading the archive gives back."""
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet"))
    folder = fresh_folder(spark, "archive")
    write_archive(pages, folder)
    page_type = pages.schema["page_id"].dataType
    return read_archive(spark, folder).select(
        F.col("page").cast(page_type).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("refers_to").cast(page_type).alias("refers_to"),
        F.octet_length("record").cast("long").alias("record_bytes"))
