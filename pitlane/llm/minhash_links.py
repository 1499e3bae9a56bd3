"""Near-duplicate texts by MinHash, with Bayesian pruning and exact proof.

Signatures are cut into bands; texts that share a band anywhere belong to one
candidate family.  Inside a family signatures are compared batch by batch: after
each batch a pair is dropped once the posterior chance that its similarity
reaches the threshold falls below the allowed miss probability.  Pairs that stay
are proved on their full shingle sets.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.stored import input_columns, stored
from pitlane.llm.textbytes import chunks, mix, shingle_sets
from pitlane.llm.tiles import Forest, compare_units, tile_pairs

BAND_ROWS = 6           # signature positions in a band
BATCH = 30              # positions compared between two looks at the posterior


def band_count(threshold: float, miss: float) -> int:
    """Bands after which a pair at the threshold stays unseen with ``miss``."""
    return max(1, math.ceil(math.log(miss) / math.log1p(-threshold ** BAND_ROWS)))


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least of ``n`` different scramblings of a set of 64-bit numbers."""
    codes, shifts = _codes(n)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 512):
        part = short[at:at + 512]
        np.minimum(low, ((part[None, :] ^ shifts[:, None]) * codes[:, None]).min(axis=1), out=low)
    return low


@lru_cache(maxsize=4)
def _codes(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7041)
    return (rng.integers(0, 2**32, n, dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 2**32, n, dtype=np.uint32))


@lru_cache(maxsize=8)
def least_matches(threshold: float, n: int, miss: float) -> tuple[int, ...]:
    """After i * BATCH positions: the fewest matches with which a pair's chance
    of a similarity of at least ``threshold`` is still ``miss`` or more, from a
    flat prior over all similarities."""
    s = (np.arange(2000) + 0.5) / 2000
    out = [0]
    for seen in range(BATCH, n + 1, BATCH):
        for m in range(seen + 1):
            density = m * np.log(s) + (seen - m) * np.log1p(-s)
            density = np.exp(density - density.max())
            if density[s >= threshold].sum() >= miss * density.sum():
                break
        out.append(m)
    return tuple(out)


def set_key(shingles: np.ndarray) -> int:
    """Fingerprint of a set.  Of n different sets about n**2 / 2**65 pairs share
    one by chance: none below a billion texts."""
    return int(mix(shingles * np.uint64(0x9E3779B97F4A7C15)).sum().astype(np.int64))


def _summaries(k: int, bands: int):
    def run(batches):
        for batch in batches:
            ids, keys, sizes, hands = [], [], [], []
            for chunk in chunks(batch.column("text")):
                for i, own in enumerate(shingle_sets(chunk, k)):
                    ids.append(chunk.first + i)
                    sizes.append(len(own))
                    if not len(own):
                        keys.append(None)
                        hands.append(None)
                        continue
                    keys.append(set_key(own))
                    hands.append(signature(own, bands * BAND_ROWS).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(keys, type=pa.int64()), pa.array(sizes, type=pa.int64()),
                 pa.array(hands, type=pa.binary())], ["id", "key", "n_shingles", "signature"])
    return run


def _sets(k: int):
    def run(batches):
        for batch in batches:
            keys, rows, sets = batch.column("key").to_pylist(), [], []
            for chunk in chunks(batch.column("text")):
                for i, own in enumerate(shingle_sets(chunk, k), chunk.first):
                    if len(own) and set_key(own) == keys[i]:      # else another text under the same id
                        rows.append(i)
                        sets.append(own.tobytes())
            own = batch.select(["key", "family", "signature"]).take(pa.array(rows, type=pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(sets, type=pa.binary())],
                                             ["key", "family", "signature", "shingles"])
    return run


def _compare(threshold: float, miss: float):
    share = round(threshold * 10_000)        # exact in whole numbers

    def compare(table: pa.Table) -> pa.RecordBatch | None:
        keys = table.column("key").to_pylist()
        side = table.column("side").to_numpy()
        hands = np.array([np.frombuffer(x, dtype=np.uint32) for x in table.column("signature").to_pylist()])
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        size = np.array([len(x) for x in sets])
        first, second = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        needed = least_matches(threshold, hands.shape[1], miss)
        forest = Forest(len(keys))
        for at in range(0, len(first), 128):
            rows = first[at:at + 128]
            i, j = np.meshgrid(rows, second, indexing="ij")
            # sizes alone bound the similarity
            near = np.minimum(size[i], size[j]) * 10_000 >= share * np.maximum(size[i], size[j])
            if side[0] == 2:
                near &= i < j
            i, j = i[near], j[near]
            matches = np.zeros(len(i), dtype=np.int64)
            for step, fewest in enumerate(needed[1:]):
                part = slice(step * BATCH, (step + 1) * BATCH)
                keep = []
                for x in range(0, len(i), 16384):
                    y = slice(x, x + 16384)
                    matches[y] += (hands[i[y], part] == hands[j[y], part]).sum(axis=1)
                    keep.append(matches[y] >= fewest)
                keep = np.concatenate(keep) if keep else np.zeros(0, dtype=bool)
                i, j, matches = i[keep], j[keep], matches[keep]
            order = np.argsort(-matches, kind="stable")
            for a, b in zip(i[order].tolist(), j[order].tolist()):
                if forest.root(a) == forest.root(b):
                    continue                  # already known to belong together
                both = np.concatenate([sets[a], sets[b]])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 10_000 * shared >= share * (len(both) - shared):
                    forest.join(a, b)
        found = [(keys[x], keys[forest.root(x)]) for x in range(len(keys)) if forest.root(x) != x]
        if not found:
            return None
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["a", "b"])
    return compare


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         k: int = 5, threshold: float = 0.8, band_miss: float = 1e-6,
                         prune_miss: float = 1e-4) -> DataFrame:
    """One row per document: id, ``n_shingles`` (distinct runs of ``k`` words),
    ``component_id`` (smallest id reachable through pairs whose shingle sets
    have a Jaccard similarity of at least ``threshold``) and ``kept`` (it has
    that smallest id).

    Words are runs without white space, A-Z lower-cased.  A text of fewer than
    ``k`` words has one shingle, of all its words; NULL texts and those without
    words have none and link with nothing.  Texts with equal sets are compared
    once.  Rows that repeat an id stay rows of their own; a NULL id is ignored
    when the smallest one is sought.  ``band_miss`` and ``prune_miss`` bound the
    chance to lose a pair at the threshold in banding and in pruning.
    """
    rows = input_columns(docs, id=id_col, text=text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    bands = band_count(threshold, band_miss)
    bands += -bands * BAND_ROWS % BATCH // BAND_ROWS       # whole batches
    summaries = stored(rows.mapInArrow(
        _summaries(k, bands), f"id {id_type}, key long, n_shingles long, signature binary"), "signatures")
    classes = summaries.where("key is not null").groupBy("key").agg(F.min("id").alias("id"),
                                                                     F.first("signature").alias("signature"))
    width = 4 * BAND_ROWS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(
        b, F.substring(F.col("signature"), b * width + 1, F.lit(width)))))
    buckets = stored(classes.select("key", band.alias("bucket")), "bands")
    first = buckets.groupBy("bucket").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = buckets.join(first, "bucket").select(F.col("key").alias("a"), F.col("first").alias("b")).where("a <> b")
    families = connected_components(shared)
    chosen = (classes.join(families.select(F.col("node").alias("key"), F.col("root").alias("family")), "key")
              .select("key", "family", "signature", F.col("id").alias("chosen")))
    texts = (rows.join(chosen, rows["id"].eqNullSafe(chosen["chosen"]))
             .select("key", "family", "signature", "text"))
    sets = stored(texts.mapInArrow(_sets(k), "key long, family long, signature binary, shingles binary"),
                  "shingles")
    linked = stored(compare_units(
        tile_pairs(sets, "family", "key").select("unit", "side", "key", "signature", "shingles"),
        _compare(threshold, prune_miss), "a long, b long"), "text-links")
    roots = connected_components(linked)
    members = (summaries.select("id", "key", "n_shingles")
               .join(roots.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    least = members.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return members.join(least, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicate_texts(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), threshold=0.85)
