"""Hard negatives for contrastive training, by a secondary-sort shuffle.

Every anchor's scores are keyed by (anchor, descending score, id) and sorted in
the shuffle.  One pass over the sorted rows then opens a window at each positive
and hands the negatives that fall into open windows to it, so that no anchor's
rows are ever held together.

Blocks of rows are scored against blocks of anchors.  A block sends only scores
that can still be among those asked for, which leaves the result as it would be
with all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.stored import input_columns, spread, stored
from pitlane.llm.tiles import units

_LOWEST = np.iinfo(np.int64).min


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` with all of ``b``."""
    largest = a.shape[1] * int(np.abs(a.astype(float)).max()) * int(np.abs(b.astype(float)).max())
    if largest < 1 << 53:       # exact in doubles, which multiply much faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if largest < 1 << 56:       # a hundred times a score must fit as well
        return a @ b.T
    raise ValueError("vector components are too large for scores of 64 bits")


def _largest(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row the positions of the ``k`` largest scores other than _LOWEST;
    of equal scores those further left."""
    k = min(k, scores.shape[1])
    edge = np.partition(scores, -k, axis=1)[:, -k]
    found = []
    for row, least in zip(scores, edge):
        at = np.flatnonzero((row >= least) & (row > _LOWEST))
        found.append(at[np.argsort(-row[at], kind="stable")[:k]])
    return found


def _score_blocks(k: int, low: int, high: int, at_once: int = 128):
    """The best ``k`` rows of each anchor of a unit: rows of its label, or for
    anchors with ``floors`` (scores of their positives) rows of other labels
    within the window of each positive."""
    def run(batches):
        for table in units(batches):
            asks = table.column("asks").to_numpy(zero_copy_only=False)
            if asks.all() or not asks.any():
                continue
            ids = table.column("id").to_numpy()
            labels = table.column("label").to_numpy()
            values = table.column("values").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            floors = table.column("floors").to_pylist()
            rows = np.flatnonzero(~asks)
            rows = rows[np.argsort(ids[rows], kind="stable")]
            anchors = np.flatnonzero(asks)
            out: list[tuple[int, int, int]] = []
            for start in range(0, len(anchors), at_once):
                part = anchors[start:start + at_once]
                scores = _products(values[part], values[rows])
                same = labels[part][:, None] == labels[rows][None, :]
                if floors[part[0]] is None:
                    fits = [same & (ids[part][:, None] != ids[rows][None, :])]
                else:
                    most = max(len(floors[a]) for a in part)
                    tops = np.array([floors[a] + [-1] * (most - len(floors[a])) for a in part])
                    fits = [~same & (100 * scores >= low * top) & (100 * scores <= high * top)
                            for top in (tops[:, i:i + 1] for i in range(most))]
                found = set()
                for fit in fits:
                    for q, best in enumerate(_largest(np.where(fit, scores, _LOWEST), k)):
                        found.update((q, at) for at in best.tolist())
                out += [(int(ids[part[q]]), int(ids[rows[at]]), int(scores[q, at])) for q, at in found]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in zip(*out)],
                                                 ["anchor_id", "id", "score"])
    return run


def _windows(low: int, high: int, wanted: int):
    """Give negatives to the open windows of the anchor they are sorted under."""
    def run(batches):
        anchor, windows = None, []
        for batch in batches:
            out = []
            for key in batch.column("key").to_pylist():
                if key["anchor"] != anchor:
                    anchor, windows = key["anchor"], []
                score, row = -key["minus_score"], key["id"]
                if not key["negative"]:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, top, given = window
                    if given < wanted and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, row, top, score))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=pa.int32() if i == 2 else pa.int64()) for i, x in enumerate(zip(*out))],
                    ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        rows_per_block: int = 16384, anchors_per_block: int = 2048) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of floor(``scale`` * component).  The positives
    of an anchor are the ``positives`` best other rows of its label.  Each gets
    the ``negatives`` best rows of other labels that score ``low`` to ``high``
    percent of the positive's own score.  Ties go to the smaller id; there are
    fewer rows where fewer exist.

    Rows without id or label, and vectors that are NULL, empty or hold NULL or
    non-finite components, take no part; only vectors of equal length meet.  Of
    rows that share an id, the one with the smallest label, then vector, counts.
    An empty table gives no rows.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("windows lie between 0 and 100 percent of the positive's score")
    spark = vectors.sparkSession
    rows = input_columns(vectors.withColumn("asks", F.coalesce(is_anchor, F.lit(False))),
                         id=id_col, vector=vector_col, label=label_col, asks="asks")
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~unusable)
            .groupBy(F.col("id").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("values"), "asks")).alias("row")))
    rows = stored(rows.select("id", "row.*"), "quantised")
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks = max(1, -(-n // max(512, min(rows_per_block, -(-n // 24)))))
    anchor_blocks = max(1, -(-asked // anchors_per_block))

    def blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def scored(anchors: DataFrame, k: int, purpose: str) -> DataFrame:
        """``anchors`` against all rows, block by block."""
        every = (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"))
                 .withColumn("anchor_block", blocks(anchor_blocks)).withColumn("asks", F.lit(False))
                 .withColumn("floors", F.lit(None).cast("array<long>")))
        asking = (anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int"))
                  .withColumn("block", blocks(row_blocks)))
        dealt = every.unionByName(asking).select(
            F.xxhash64("block", "anchor_block", F.size("values")).alias("unit"), "asks", "id", "label", "values", "floors")
        return stored(spread(dealt, "unit").sortWithinPartitions("unit")
                      .mapInArrow(_score_blocks(k, low, high), "anchor_id long, id long, score long"), purpose, 4096)

    anchors = rows.where("asks")
    near = scored(anchors.withColumn("floors", F.lit(None).cast("array<long>")), positives, "positives")
    best = near.groupBy("anchor_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("minus_score"), "id"))), 1, positives).alias("best"))
    best = stored(best, "best-positives")
    floors = best.select(F.col("anchor_id").alias("id"), F.transform("best", lambda b: -b["minus_score"]).alias("floors"))
    far = scored(anchors.join(floors, "id"), negatives, "negatives")

    keyed = (best.select("anchor_id", F.inline("best")).select("anchor_id", "minus_score", F.lit(False).alias("negative"), "id")
             .unionByName(far.select("anchor_id", (-F.col("score")).alias("minus_score"), F.lit(True).alias("negative"), "id"))
             .select(F.struct(F.col("anchor_id").alias("anchor"), "minus_score", "negative", "id").alias("key")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "key.anchor").sortWithinPartitions("key").mapInArrow(
        _windows(low, high, negatives),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
