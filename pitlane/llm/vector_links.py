"""Near-duplicate vectors: exact links at a cosine threshold.

Vectors are rotated onto their principal components, so that most of a
product's weight sits in the leading dimensions.  Tiles of vectors are
compared on those first; the rest of each product is bounded by the norms of
the remaining components, and a pair is dropped as soon as its cosine cannot
reach the threshold any more.  Pairs that stay get their full cosine in double
precision from the original components.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.stored import input_columns, stored
from pitlane.llm.tiles import Forest, compare_units, tile_pairs

STEP = 8            # dimensions added between two bounds
DENSE = 0.02        # share of open pairs above which a tile is multiplied whole


def _rotation(classes: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes of the most frequent vector length.  Only the order in
    which products are summed depends on them, never a result."""
    common = classes.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if common is None or common["size"] < 2 or common["size"] > 4096:
        return {}
    unit = classes.where(F.col("size") == common["size"]).select(
        array_to_vector(F.transform("vector", lambda x: x / F.col("norm"))).alias("v"))
    return {common["size"]: PCA(k=common["size"], inputCol="v", outputCol="p").fit(unit).pc.toArray()}


def _pairs_above(a: np.ndarray, b: np.ndarray, same: bool, rotation: np.ndarray | None,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of unit vectors with cosine >= threshold; i < j where
    both sides are the same tile."""
    ra, rb = (a, b) if rotation is None else (a @ rotation, b @ rotation)
    d = a.shape[1]
    # norms of the components from each dimension on, and 0 behind the last
    rest = [np.sqrt(np.pad(np.cumsum((r * r)[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))
            for r in (ra, rb)]
    slack = threshold - 1e-9
    total = np.zeros((len(a), len(b)))
    alive = np.tri(len(a), k=-1, dtype=bool).T if same else np.ones(total.shape, dtype=bool)
    at = 0
    while at < d and alive.mean() > DENSE:      # whole tiles while many pairs are open
        end = min(d, at + STEP)
        total += ra[:, at:end] @ rb[:, at:end].T
        alive &= total + np.outer(rest[0][:, end], rest[1][:, end]) >= slack
        at = end
    i, j = np.nonzero(alive)
    total = total[i, j]
    for at in range(at, d, STEP):               # then only the pairs still open
        end = min(d, at + STEP)
        total = total + np.einsum("ij,ij->i", ra[i, at:end], rb[j, at:end])
        keep = total + rest[0][i, end] * rest[1][j, end] >= slack
        i, j, total = i[keep], j[keep], total[keep]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _compare(threshold: float, rotations: dict[int, np.ndarray]):
    def compare(table: pa.Table) -> pa.RecordBatch | None:
        keys = table.column("key").to_pylist()
        copies = table.column("copies").to_numpy()
        side = table.column("side").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        vectors = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        first = np.flatnonzero(side != 1)
        second = np.flatnonzero(side != 0)
        links = np.zeros(len(keys), dtype=np.int64)
        forest = Forest(len(keys))
        block = 1024
        same = side[0] == 2
        for x in range(0, len(first), block):
            for y in range(x if same else 0, len(second), block):
                p, q = first[x:x + block], second[y:y + block]
                i, j = _pairs_above(vectors[p], vectors[q], same and x == y,
                                    rotations.get(vectors.shape[1]), threshold)
                i, j = p[i], q[j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                # a path through each row's partners keeps the same components
                for u, v in zip(i.tolist(), j.tolist()):
                    forest.join(u, v)
        found = np.flatnonzero(links).tolist()
        if not found:
            return None
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[k] for k in found]), pa.array(links[found]),
             pa.array([keys[forest.root(k)] for k in found])], ["key", "links", "parent"])
    return compare


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other rows of the same label
    with cosine >= ``threshold``), ``component_id`` (smallest id reachable by
    links, its own included) and ``kept`` (it has that smallest id).

    Equal vectors of a label are compared once and counted as often as they
    occur.  Rows without label, and vectors that are NULL, empty, zero or hold
    NULL or non-finite components, link with nothing; so do vectors of
    different lengths.  Rows that repeat an id stay rows of their own.  A NULL
    id is ignored when the smallest one is sought; an empty table gives none.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = input_columns(vectors, id=id_col, vector=vector_col, label=label_col)
    rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    # divided by its largest component first, a norm neither over- nor underflows
    top = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("top"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (rows.withColumn("usable", F.col("label").isNotNull() & (F.size("vector") > 0)
                            & F.coalesce(finite, F.lit(False)))
            .withColumn("top", top)
            .withColumn("usable", F.coalesce(F.col("usable") & (F.col("top") > 0), F.lit(False)))
            .withColumn("vector", F.when(F.col("usable"), scaled)).drop("top")
            .withColumn("key", F.when(F.col("usable"), F.md5(
                F.to_json(F.struct("label", "vector"))))))
    rows = stored(rows, "vectors")
    classes = (rows.where("usable").groupBy("key")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                    F.first("vector").alias("vector"))
               .withColumn("size", F.size("vector"))
               .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
               .withColumn("family", F.xxhash64("label", "size")))
    classes = stored(classes, "vector-classes")
    paired = tile_pairs(classes.select("key", "copies", "vector", "family"), "family", "key", least=512)
    found = stored(compare_units(
        paired.select("unit", "side", "key", "copies", "vector"),
        _compare(threshold, _rotation(classes)), "key string, links long, parent string"), "vector-links")
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("parent").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    linked = (classes.select("key", "copies").join(links, "key", "left")
              .join(roots.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key"))
              .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))))
    members = rows.select("id", "key").join(linked.select("key", "root", "n_links"), "key", "left")
    least = members.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return (members.join(least, "root", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return vector_links(spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet")))
