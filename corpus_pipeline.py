"""Preparation of a training corpus: filter, deduplicate, mix and tokenise.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns documents with the same columns; the last returns their
tokens and places.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.minhash_links import near_duplicate_texts
from pitlane.llm.passage_removal import remove_repeated_passages
from pitlane.llm.source_mixing import mix_sources
from pitlane.llm.stored import made, remove_made, small_batches, stored
from pitlane.llm.streaming_bpe import encode_texts
from pitlane.llm.toxicity import score_texts, train


#: Fifty words of running text rarely take fewer bytes.
PASSAGE_BYTES = 240

_working: list[str] = []        # tables that the latest stage worked with


def _stage(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Remove what the stage before worked with, unless ``docs`` still reads it."""
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_made(spark, _working, docs)
        small_batches(spark)
        before = set(made)
        out = step(spark, docs, sf_dir)
        _working[:] = [path for path in made if path not in before]
        return out
    return run_step


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, learned from all labels."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return score_texts(docs, train(docs, labels)).where("toxicity < 0.5").select(*docs.columns)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, one
    without id only where the group has no other.

    Rows are told apart by id and text, so different texts under one id are
    documents of their own, and of rows that repeat both one stays.  NULL and
    empty texts are no copies of each other unless their ids are equal too.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("print"))
    keyed = docs.withColumn("_row", row)
    kept = near_duplicate_texts(keyed, id_col="_row").where("kept").select("_row").distinct()
    return keyed.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


@_stage
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of at least PASSAGE_BYTES that occur
    elsewhere; those of which nothing is left go.  NULL and empty texts stay."""
    cut = remove_repeated_passages(docs, PASSAGE_BYTES)
    whole = cut.where("removal.n_removed = 0 or removal.n_removed < removal.n_bytes")
    return (whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


@_stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order that keeps every stretch at the target mix."""
    mixed = mix_sources(docs, F.octet_length("text"))
    return mixed.repartitionByRange("mix").sortWithinPartitions("mix").select(*docs.columns)


@_stage
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order in which ``docs`` was written,
    and ``place``, by which to sort for that order.

    Spark reads large part files first, so the order is taken from the number and
    name of each row's file and the row's index in it.
    """
    name = F.col("_metadata.file_name")
    place = F.struct(F.expr("try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1) as long)").alias("part"),
                     name.alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select(F.struct(place.alias("place"), "doc_id").alias("key"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "key.place").sortWithinPartitions("key.place")
    tokens = encode_texts(ordered, id_col="key")
    return tokens.select("key.doc_id", *(c for c in tokens.columns if c != "key"), "key.place")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("repeated passages", drop_repeated_passages), ("source mix", mix_to_weights), ("tokens", tokenise)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``, each stored before the next."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
