"""Interleaving sources so that every stretch of the order has the wanted mix.

Each source's texts are cut into blocks of equal size.  With a target weight w,
block k of a source (from 0) is released at slot floor(k/w) and due by slot
ceil((k+1)/w).  Taking the released block with the earliest deadline in every
slot keeps each source within one block of its exact share at all times (fair
proportional scheduling).  Sorting by deadline alone would not: a large source
would run ahead while the first blocks of many small ones aren't due yet.

Which block comes next depends on all before it, so one task deals the slots.  It
sees a row per source and takes a step per block, never a text; everything that
grows with the texts is spread over all machines.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitlane.llm.stored import stored


def block_slots(sources: Iterable[tuple[object, float, int]]) -> Iterator[tuple]:
    """(source, block, slot, release, deadline) for all blocks, by slot.

    ``sources`` are (source, slots per block, number of blocks), those with the
    fewest slots per block first.  They are taken one by one when their first block
    is next, so only sources with further blocks are held.  Slots of a source
    that has run out stay free where no other block is released.
    """
    coming = enumerate(sources)
    new = next(coming, None)
    waiting: list[tuple] = []       # by release
    ready: list[tuple] = []         # by deadline
    slot = 0
    while new or waiting or ready:
        if not new and not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, k, source = heapq.heappop(waiting)
            heapq.heappush(ready, (ceil((k + 1) * source[1]), i, k, release, source))
        if new and (not ready or (ceil(new[1][1]), new[0]) < ready[0][:2]):
            i, source = new
            due, k, release = ceil(source[1]), 0, 0
            new = next(coming, None)
        else:
            due, i, k, release, source = heapq.heappop(ready)
        yield source[0], k, slot, release, due
        if k + 1 < source[2]:
            heapq.heappush(waiting, (floor((k + 1) * source[1]), i, k + 1, source))
        slot += 1


def _deal_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    kind = first.schema.field("source").type

    def sources():
        batch = first
        while batch is not None:
            yield from zip(*(batch.column(c).to_pylist() for c in ("source", "pace", "blocks")))
            batch = next(batches, None)
    slots = block_slots(sources())
    while rows := list(islice(slots, 10_000)):
        source, *numbers = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(source, kind), *(pa.array(x, pa.int64()) for x in numbers)],
                                         ["source", "block", "slot", "release", "deadline"])


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: Mapping | None = None, exponent: float = 0.5,
                block_bytes: int = 1 << 16, lanes: int = 1024) -> DataFrame:
    """All columns of ``docs`` and ``mix``, a struct that gives the mixed order:
    ``slot``, ``position`` (bytes of the source before the row), then the
    block's ``release``, ``deadline`` and number, and the source's ``weight``.

    ``size`` is a row's share of a block, its bytes as a rule; NULL and 0 count
    as one.  ``weights`` holds the wanted share of each source; where it is not
    given, a source weighs its total size to the power ``exponent``, which lifts
    small sources.  NULL is a source of its own.  No row is dropped or repeated:
    once a source has run out, the others go on in proportion.  A row belongs to
    the block in which it begins.  ``lanes`` splits every source for numbering
    its rows, so that a large one is no single task.
    """
    spark = docs.sparkSession
    held = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("held")
    order = F.xxhash64(F.col(f"`{id_col}`"))
    rows = docs.select(held, F.col(f"`{source_col}`").alias("source"), order.alias("order"),
                       F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"))
    rows = rows.withColumn("lane", F.pmod(F.xxhash64("order"), F.lit(lanes)))
    lane_sizes = stored(rows.groupBy("source", "lane").agg(F.sum("size").alias("size")), "mix-lanes")
    kind = rows.schema["source"].dataType.simpleString()
    totals = lane_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        wanted = totals.withColumn("wanted", F.pow("size", F.lit(exponent)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"source {kind}, wanted double")
        wanted = (totals.alias("x").join(given.alias("y"), F.col("x.source").eqNullSafe(F.col("y.source")), "left")
                  .select("x.source", "size", "wanted"))
    good = F.coalesce((F.col("wanted") > 0) & ~F.isnan("wanted"), F.lit(False))
    whole, bad = wanted.agg(F.sum("wanted"), F.count_if(~good)).first()
    if bad:
        raise ValueError("every source needs a positive weight")
    paces = wanted.select("source", (F.lit(whole) / F.col("wanted")).cast("double").alias("pace"),
                          (F.floor((F.col("size") - 1) / block_bytes) + 1).alias("blocks"))
    slots = stored(paces.repartition(1).sortWithinPartitions("pace", "source").mapInArrow(
        _deal_slots, f"source {kind}, block long, slot long, release long, deadline long"), "mix-slots", 10_000)
    before = W.partitionBy("source").orderBy("lane").rowsBetween(W.unboundedPreceding, -1)
    starts = (lane_sizes.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).alias("x")
              .join(wanted.alias("y"), F.col("x.source").eqNullSafe(F.col("y.source")))
              .select("x.source", "lane", "start", (F.col("wanted") / F.lit(whole)).alias("weight")))
    within = W.partitionBy("source", "lane").orderBy("order").rowsBetween(W.unboundedPreceding, -1)
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("x")
              .join(starts.alias("y"), F.col("x.source").eqNullSafe(F.col("y.source"))
                    & (F.col("x.lane") == F.col("y.lane")))
              .select("held", "x.source", "weight", (F.col("start") + F.col("inside")).alias("position"))
              .withColumn("block", F.floor(F.col("position") / block_bytes)))
    return (placed.alias("x").join(slots.alias("y"), F.col("x.source").eqNullSafe(F.col("y.source"))
                                   & (F.col("x.block") == F.col("y.block")))
            .select("held.*", F.struct("slot", "position", "release", "deadline", "x.block", "weight").alias("mix")))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in the mixed order."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    light = docs.select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mix_sources(light, F.col("n_bytes")).select("doc_id", "source", "n_bytes", "mix.*")
