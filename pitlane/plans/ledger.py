"""The batch ledger and the landing listing.

``batch_control`` records each batch's life: ``in_progress`` when a load
opens it, ``completed`` when gold is written.  ``batch_events`` is an
append-only log of load requests that table-triggered jobs watch.  Both are
small control tables stored in the lakehouse ``control`` layer.

The listing of the landing area (``path, size_bytes, modified_at``) tells
which batch folders exist: a folder directly under ``landing/`` named
``YYYY-MM`` that holds at least one file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.batches import (batch_id_to_int, batch_of_path,
                                       validate_batch_id)
from pitlane.operators.dedup import keep_first
from pitlane.operators.sets import except_keys, first_by
from pitlane.operators.upsert import update_matched
from pitlane.sources import schemas
from pitlane.sources.lakehouse import Lakehouse

IN_PROGRESS, COMPLETED, WITHDRAWN, HELD = "in_progress", "completed", "withdrawn", "held"
FLAG_PATTERN = r"^landing/\d{4}-\d{2}/flags/[^/]+\.flag$"


def batch_folders(listing: DataFrame) -> DataFrame:
    """Distinct batch folder names found in a listing."""
    return (listing.select(batch_of_path("path").alias("batch_id"))
                   .where(F.col("batch_id").isNotNull()).distinct())


def next_batch(listing: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """The smallest batch folder the ledger has neither opened nor completed.

    One row: ``p_batch_id`` and ``has_batch`` (``''`` and ``'false'`` when
    nothing is pending).  A missing ledger counts as empty; a batch stuck
    ``in_progress`` is skipped (resume it by id).
    """
    folders = batch_folders(listing)
    if ledger is not None:
        tracked = ledger.where(F.col("status").isin(IN_PROGRESS, COMPLETED, HELD))
        folders = except_keys(folders, tracked, ["batch_id"])
    smallest = first_by(folders, "batch_id").withColumnRenamed("batch_id", "b")
    return smallest.select(
        F.coalesce(F.col("b"), F.lit("")).alias("p_batch_id"),
        F.when(F.col("b").isNotNull(), F.lit("true")).otherwise(F.lit("false"))
         .alias("has_batch"))


def landing_manifest(listing: DataFrame) -> DataFrame:
    """Per batch folder: data files, bytes, flag, last change, readiness.

    A path listed twice counts once, with its latest listing (ties: larger
    size).  A batch is ready when a flag exists and no data file changed
    after the earliest flag.
    """
    latest = keep_first(listing, ["path"], [F.col("modified_at").desc(),
                                            F.col("size_bytes").desc()])
    rows = (latest.withColumn("batch_id", batch_of_path("path"))
                  .where(F.col("batch_id").isNotNull())
                  .withColumn("_flag", F.col("path").rlike(FLAG_PATTERN)))
    data = ~F.col("_flag")
    per = rows.groupBy("batch_id").agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0))
         .cast("long").alias("total_bytes"),
        F.max(F.col("_flag")).alias("has_flag"),
        F.max(F.when(data, F.col("modified_at"))).alias("last_modified"),
        F.min(F.when(F.col("_flag"), F.col("modified_at"))).alias("_first_flag"))
    ready = F.col("has_flag") & F.coalesce(
        F.col("last_modified") <= F.col("_first_flag"), F.lit(True))
    return per.select("batch_id", "data_files", "total_bytes", "has_flag",
                      "last_modified", ready.alias("ready"))


def stuck_batches(ledger: DataFrame) -> DataFrame:
    """Batches left in progress by crashed runs, or opened more than once."""
    per = ledger.groupBy("batch_id").agg(
        F.count_if(F.col("status") == IN_PROGRESS).alias("open_rows"),
        F.count_if(F.col("status") == COMPLETED).alias("completed_rows"),
        F.min("created_timestamp").alias("first_opened"),
        F.max("updated_timestamp").alias("last_touched"),
        F.count(F.lit(1)).alias("_rows"))
    stuck = (F.col("open_rows") > 0) & (F.col("completed_rows") == 0)
    return (per.where(stuck | (F.col("_rows") > 1))
               .select("batch_id", "open_rows", "completed_rows", "first_opened",
                       "last_touched", stuck.alias("stuck")))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """One row per batch: its status (completed wins) and first opening."""
    return ledger.groupBy("batch_id").agg(
        F.when(F.max((F.col("status") == COMPLETED).cast("int")) == 1,
               F.lit(COMPLETED)).otherwise(F.max("status")).alias("status"),
        F.min("created_timestamp").alias("opened_at"))


class Ledger:
    """The stored batch ledger and event log of one lakehouse."""

    LAYER, TABLE, EVENTS = "control", "batch_control", "batch_events"

    def __init__(self, lakehouse: Lakehouse, clock=None):
        self.lh = lakehouse
        self.spark = lakehouse.spark
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def _now(self):
        return F.lit(self.clock()).cast("timestamp")

    def ensure(self) -> None:
        self.lh.ensure(self.LAYER, self.TABLE, schemas.BATCH_CONTROL)

    def read(self) -> DataFrame:
        self.ensure()
        return self.lh.read(self.LAYER, self.TABLE)

    def adopt(self, rows: DataFrame) -> None:
        """Take over an existing ledger's rows (e.g. from another store)."""
        self.lh.write(rows.select(*schemas.BATCH_CONTROL.fieldNames()),
                      self.LAYER, self.TABLE)

    def begin(self, batch_id: str) -> bool:
        """Open a batch as ``in_progress`` once; True when a row was added.  A
        withdrawn batch can be opened again."""
        batch_id = validate_batch_id(batch_id)
        ledger = self.read()
        if not ledger.where((F.col("batch_id") == batch_id) & (F.col("status") != WITHDRAWN)).isEmpty():
            return False
        now = self._now()
        row = (self.spark.range(1)
                   .select(F.lit(batch_id).alias("batch_id"),
                           F.lit(IN_PROGRESS).alias("status"),
                           now.alias("created_timestamp"),
                           now.alias("updated_timestamp")))
        self.lh.append(row, self.LAYER, self.TABLE)
        return True

    def is_open(self, batch_id: str) -> bool:
        """Whether a run opened the batch and never completed it."""
        return not self.read().where((F.col("batch_id") == batch_id)
                                     & (F.col("status") == IN_PROGRESS)).isEmpty()

    def complete(self, batch_id: str) -> None:
        """Move the batch's ``in_progress`` rows to ``completed``."""
        self._move(batch_id, F.col("status") == IN_PROGRESS, COMPLETED)

    def hold(self, batch_id: str) -> None:
        """Mark an open batch as kept out; it is not offered for loading again."""
        self._move(batch_id, F.col("status") == IN_PROGRESS, HELD)

    def withdraw(self, batch_id: str) -> None:
        """Mark all of the batch's rows as withdrawn, which makes it pending."""
        self._move(batch_id, F.col("status") != WITHDRAWN, WITHDRAWN)

    def _move(self, batch_id: str, condition, status: str) -> None:
        batch_id = validate_batch_id(batch_id)
        hit = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"))
        updated = update_matched(self.read(), ["batch_id"], hit, condition,
                                 {"status": F.lit(status), "updated_timestamp": self._now()})
        self.lh.write(updated, self.LAYER, self.TABLE)

    def reset(self) -> None:
        """Remove every row, keeping the table and its types."""
        empty = self.spark.createDataFrame([], schemas.BATCH_CONTROL)
        self.lh.write(empty, self.LAYER, self.TABLE)

    # -- event log -----------------------------------------------------------
    def events(self) -> DataFrame:
        self.lh.ensure(self.LAYER, self.EVENTS, schemas.BATCH_EVENTS)
        return self.lh.read(self.LAYER, self.EVENTS)

    def adopt_events(self, rows: DataFrame) -> None:
        self.lh.write(rows.select(*schemas.BATCH_EVENTS.fieldNames()),
                      self.LAYER, self.EVENTS)

    def log_event(self, batch_id: str) -> None:
        """Append ``(YYYYMM, now)``; earlier rows are never touched."""
        batch_id = validate_batch_id(batch_id)
        self.lh.ensure(self.LAYER, self.EVENTS, schemas.BATCH_EVENTS)
        row = self.spark.range(1).select(
            batch_id_to_int(F.lit(batch_id)).alias("batch_id"),
            self._now().alias("batch_timestamp"))
        self.lh.append(row, self.LAYER, self.EVENTS)
