"""Lenient reads that keep bad lines aside instead of failing the load.

The files are parsed once, permissively, into a table that keeps the raw
text of every malformed line (``_corrupt_record``).  Good rows are those
without it; malformed lines go verbatim, with their batch, to a quarantine
table, and a per-batch count reports them.  Parsing once and storing the
result avoids re-reading the files for each of the three outputs (Spark also
refuses queries that read only the corrupt-record column of raw files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import CORRUPT, scan_lenient

BATCH_FROM_PATH = r"/(\d{4}-\d{2})/"


def read_quarantined(spark: SparkSession, path: str, schema: T.StructType,
                     store: Lakehouse, name: str, fmt: str = "jsonl") -> DataFrame:
    """Parse ``path`` leniently; return good rows, quarantine the rest.

    ``batch_id`` is taken from the ``YYYY-MM`` folder of each file.  The
    parsed rows are stored as ``bronze.<name>_parsed`` and the malformed
    lines as ``bronze.<name>_quarantine`` (``batch_id, line, source``).
    """
    parsed = (scan_lenient(spark, path, schema, fmt)
              .withColumn("batch_id", F.regexp_extract(
                  F.col("_metadata.file_path"), BATCH_FROM_PATH, 1))
              .withColumn("data_source", F.col("_metadata.file_path")))
    store.write(parsed, "bronze", f"{name}_parsed", partition_by=["batch_id"])
    stored = store.read("bronze", f"{name}_parsed")
    bad = stored.where(F.col(CORRUPT).isNotNull()).select(
        "batch_id", F.col(CORRUPT).alias("line"), F.col("data_source").alias("source"))
    store.write(bad, "bronze", f"{name}_quarantine", partition_by=["batch_id"])
    return (stored.where(F.col(CORRUPT).isNull())
                  .select(*schema.fieldNames(), "batch_id"))


def quarantine_report(store: Lakehouse, name: str) -> DataFrame:
    """Number of quarantined lines per batch."""
    return (store.read("bronze", f"{name}_quarantine")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined_lines")))
