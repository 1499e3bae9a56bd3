"""Exact inner-product search with a bit-sliced index.

Vectors are quantised to integers and stored by bit: slice (dimension, j) is a
bitmap of the rows whose value has bit j set.  A query's scores for all rows of
a block come from adding slices with carry-save bitmap arithmetic, so they are
themselves bit slices.  The best rows are then picked from the most significant
slice downward; rows that tie at the boundary are settled by id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pitlane.llm.stored import input_columns, spread, stored
from pitlane.llm.tiles import units

def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 (padded to a multiple of 64) as 64-bit words."""
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


class SlicedBlock:
    """Bit slices of a block of integer vectors, rows in ascending id order."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        n, self.dims = values.shape
        self.bits = int(np.abs(values).max(initial=1)).bit_length() + 1
        self.offset = 1 << (self.bits - 1)
        padded = np.zeros((self.dims, -(-n // 64) * 64), dtype=np.int64)
        padded[:, :n] = (values + self.offset).T
        slices = np.stack([_pack((padded >> j & 1).astype(np.uint8)) for j in range(self.bits)], axis=1)
        flat = slices.reshape(self.dims * self.bits, -1)
        # slices of the values, of their complements, and one without rows
        self.slices = np.concatenate([flat, ~flat, np.zeros_like(flat[:1])])
        exists = np.zeros((1, padded.shape[1]), dtype=np.uint8)
        exists[0, :n] = 1
        self.exists = _pack(exists)

    def _scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slices [slice, query, word] of every query's scores, and what to
        take off each query's scores as the price of unsigned arithmetic."""
        size, none = np.abs(queries), len(self.slices) - 1
        negative = queries < 0
        top = (1 << self.bits) - 1
        shift = (size * np.where(negative, top - self.offset, self.offset)).sum(axis=1)
        held: list[list[np.ndarray]] = []
        dims = np.arange(self.dims)
        for weight in range(int(size.max(initial=1)).bit_length() + self.bits - 1):
            picks = []
            for j in range(max(0, weight - int(size.max(initial=1)).bit_length() + 1), min(self.bits, weight + 1)):
                uses = (size >> (weight - j) & 1).astype(bool)
                picks.append(np.where(uses, dims * self.bits + j + negative * (self.dims * self.bits), none))
            pick = np.sort(np.concatenate(picks, axis=1), axis=1)   # empty slices last
            pick = pick[:, :max(1, int((pick != none).sum(axis=1).max(initial=0)))]
            held.append([self.slices[pick]])
        out, weight = [], 0
        while weight < len(held):
            stack = np.concatenate(held[weight], axis=1)
            while stack.shape[1] > 1:
                full = stack.shape[1] // 3 * 3
                if full:
                    a, b, c = stack[:, 0:full:3], stack[:, 1:full:3], stack[:, 2:full:3]
                    half = a ^ b
                    total, carry = half ^ c, (a & b) | (half & c)
                    stack = np.concatenate([total, stack[:, full:]], axis=1)
                else:
                    a, b = stack[:, :1], stack[:, 1:]
                    stack, carry = a ^ b, a & b
                if weight + 1 == len(held):
                    held.append([])
                held[weight + 1].append(carry)
            held[weight] = []
            out.append(stack[:, 0])
            weight += 1
        return np.stack(out), shift

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(position of the query, id, score) of each query's ``k`` best rows
        other than those with its own id."""
        slices, shift = self._scores(queries)
        open_rows = np.repeat(self.exists, len(queries), axis=0)
        left, right = (np.searchsorted(self.ids, query_ids, side=s) for s in ("left", "right"))
        for q in np.flatnonzero(right > left).tolist():
            for row in range(left[q], right[q]):
                open_rows[q, row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        sure = np.zeros_like(open_rows)
        for s in slices[::-1]:
            higher = open_rows & s
            n = np.bitwise_count(sure | higher).sum(axis=1)[:, None]
            sure = np.where(n <= k, sure | higher, sure)
            open_rows = np.where(n > k, higher, open_rows & ~s)
        weights = np.arange(len(slices), dtype=np.int64)
        for q in range(len(queries)):
            rows, ties = (np.flatnonzero(np.unpackbits(x[q].view(np.uint8), bitorder="little"))
                          for x in (sure, open_rows))
            rows = np.concatenate([rows, ties[:max(0, k - len(rows))]])
            bits = slices[:, q, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
            scores = (bits.astype(np.int64) << weights[:, None]).sum(axis=0) - shift[q]
            yield from zip([q] * len(rows), self.ids[rows].tolist(), scores.tolist())


def _search(k: int, at_once: int = 16):
    def run(batches):
        for table in units(batches):
            asks = table.column("asks").to_numpy(zero_copy_only=False)
            ids = table.column("id").to_numpy()
            values = table.column("values").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            if asks.all() or not asks.any():
                continue
            largest = [int(np.abs(values[x].astype(float)).max()) for x in (asks, ~asks)]
            if 4 * values.shape[1] * largest[0] * largest[1] >= 1 << 62:
                raise ValueError("vector components are too large for scores of 64 bits")
            block = SlicedBlock(ids[~asks], values[~asks])
            wanted, queries = ids[asks], values[asks]
            found = [(int(wanted[at + q]), row, score) for at in range(0, len(wanted), at_once)
                     for q, row, score in block.best(wanted[at:at + at_once], queries[at:at + at_once], k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), type=pa.int64()) for x in zip(*found)] if found
                else [pa.array([], type=pa.int64())] * 3, ["query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024, k: int = 10,
                       rows_per_block: int = 16384, queries_per_block: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner
    product of floor(scale * component) for each row that meets ``is_query``.

    Ties go to the smaller id; a query has fewer rows where fewer exist.
    Vectors that are NULL, empty or hold NULL or non-finite components, and rows
    without id, take no part.  Only vectors of equal length meet.  Of rows that
    repeat an id and vector one takes part, and no row with the query's own id
    is a candidate.  Components of any size count in full; those too large for
    scores of 64 bits raise an error.  An empty table gives no rows.
    """
    rows = input_columns(vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))),
                         id=id_col, vector=vector_col, asks="asks")
    number = F.transform("vector", lambda x: x.cast("double") * scale)
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(
        rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & usable)
        .select(F.col("id").cast("long").alias("id"), "asks", F.transform(number, lambda x: F.floor(x)).alias("values"))
        .dropDuplicates(["id", "values"]), "quantised")
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks = max(1, -(-n // max(512, min(rows_per_block, -(-n // 24)))))
    query_blocks = max(1, -(-asked // queries_per_block))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = (rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"))
                  .withColumn("query_block", every(query_blocks)).withColumn("asks", F.lit(False)))
    queries = (rows.where("asks").withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
               .withColumn("row_block", every(row_blocks)))
    dealt = candidates.unionByName(queries).select(
        F.xxhash64("row_block", "query_block", F.size("values")).alias("unit"), "asks", "id", "values")
    found = stored(spread(dealt, "unit").sortWithinPartitions("unit")
                   .mapInArrow(_search(k), "query_id long, vec_id long, score long"), "best-of-blocks", 4096)
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding."""
    vectors = spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
