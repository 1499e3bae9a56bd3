"""Prefix trie of conversations, built as a z-fast trie in Spark tables.

Turns play the part of letters.  A conversation is known by its *path*, the
digest of every prefix.  The trie is kept compacted: a row for each place where
conversations part or end, holding the edge that leads to it.  Each row is found
by its *handle*, the path's digest at the depth within the edge that has the
most trailing zero bits (the two-fattest one).

Conversations are inserted in batches.  All of them look for the edge at which
they leave the trie by fat binary search, a join on the handle for each halving.
Edges are then split where conversations leave them, and of those that leave at
the same place by the same turn, one becomes a new edge; the others follow in
the next batch, at least one turn further down.  In the end edges are expanded
into a row for every depth.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.stored import input_columns, stored

_NODE = ["key", "low", "depth", "first", "handle", "path", "sizes"]


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _prefixes(turns: pd.Series) -> pd.Series:
    """A digest for every prefix of a list of digests."""
    def chain(digests):
        out, last = [], b""
        for digest in digests:
            last = hashlib.blake2b(last + digest, digest_size=16).digest()
            out.append(last)
        return out
    return turns.map(chain)


def _two_fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] with the most trailing zero bits."""
    bits = F.length(F.bin(low.bitwiseXOR(high).cast("long"))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def _nodes(rows: DataFrame) -> DataFrame:
    """Trie rows from ``path`` and ``sizes`` of at least ``depth`` turns, the last
    edge starting after ``low``."""
    return (rows.withColumn("path", F.slice("path", F.lit(1), F.col("depth")))
            .withColumn("sizes", F.slice("sizes", F.lit(1), F.col("depth")))
            .withColumn("key", F.element_at("path", F.col("depth")))
            .withColumn("first", F.element_at("path", F.col("low") + 1))
            .withColumn("handle", F.element_at("path", _two_fattest(F.col("low"), F.col("depth"))))
            .select(*_NODE))


def _exits(open_: DataFrame, trie: DataFrame, turns_left: int) -> DataFrame:
    """Where each open conversation leaves the trie: ``at``, the depth of the
    deepest row on its path, and ``until``, the depth up to which it follows the
    edge below, whose row is ``edge`` (NULL without one)."""
    found = open_.withColumn("right", F.col("length"))
    handles = trie.select("handle", F.struct("key", "low", "depth").alias("hit"))
    for _ in range(turns_left.bit_length()):
        middle = F.when(F.col("at") < F.col("right"), _two_fattest(F.col("at"), F.col("right")))
        whole = (F.col("hit.depth") <= F.col("length")) & (
            F.element_at("path", F.least("hit.depth", "length")) == F.col("hit.key"))
        found = (found.withColumn("middle", middle)
                 .withColumn("handle", F.when(F.col("middle").isNotNull(), F.element_at("path", F.coalesce("middle", F.lit(1)))))
                 .join(handles, "handle", "left")
                 .withColumn("at_next", F.when(F.col("hit").isNull(), F.col("at"))
                             .when(whole, F.col("hit.depth")).otherwise(F.col("hit.low")))
                 .withColumn("right", F.when(F.col("middle").isNull(), F.col("right"))
                             .when(F.col("hit").isNull(), F.col("middle") - 1)
                             .when(whole, F.col("right")).otherwise(F.col("hit.low")))
                 .withColumn("at", F.col("at_next")).drop("handle", "hit", "middle", "at_next"))
    edges = trie.select("first", F.struct("key", "low", "depth", "path").alias("edge"))
    common = F.size(F.filter(
        F.sequence(F.col("at") + 1, F.greatest(F.least("length", "edge.depth"), F.col("at") + 1)),
        lambda i: (i <= F.least("length", "edge.depth")) & (F.get("path", i - 1) == F.get("edge.path", i - 1))))
    return (found.drop("right").withColumn("first", F.get("path", F.col("at")))
            .join(edges, "first", "left")
            .withColumn("until", F.when(F.col("edge").isNull(), F.col("at")).otherwise(F.col("at") + common))
            .withColumn("edge", F.when((F.col("until") > F.col("at")) & (F.col("until") < F.col("edge.depth")), F.col("edge.key")))
            .drop("first"))


def build_trie(paths: DataFrame) -> DataFrame:
    """The compacted trie over distinct ``path`` arrays (with ``sizes``): ``key``
    (the digest of the whole prefix), ``low`` and ``depth`` (the edge's ends),
    ``first``, ``handle``, ``path``, ``sizes``.  The root has no row."""
    open_ = paths.select("path", "sizes", F.size("path").alias("length"), F.lit(0).alias("at")).where("length > 0")
    turns_left = 0          # the trie is empty yet, so there is nothing to search
    trie = _nodes(open_.limit(0).select("path", "sizes", F.lit(0).alias("low"), F.col("length").alias("depth")))
    while turns_left is not None:
        found = stored(_exits(open_, trie, turns_left), "trie-exits")
        cuts = found.where("edge is not null").groupBy(F.col("edge").alias("key")).agg(F.collect_set("until").alias("cuts"))
        ends = F.concat(F.sort_array("cuts"), F.array("depth"))
        parts = (trie.join(cuts, "key").select("path", "sizes", F.posexplode(ends).alias("i", "end"), "low", ends.alias("ends"))
                 .select("path", "sizes", F.when(F.col("i") == 0, F.col("low")).otherwise(F.get("ends", F.col("i") - 1)).alias("low"),
                         F.col("end").alias("depth")))
        leaving = found.where("until < length").withColumn("first", F.get("path", F.col("until")))
        leaves = (leaving.groupBy("first").agg(F.min(F.struct("length", "path", "sizes", "until")).alias("new"))
                  .select("new.path", "new.sizes", F.col("new.until").alias("low"), F.col("new.length").alias("depth")))
        trie = stored(trie.join(cuts, "key", "left_anti").select(*_NODE)
                      .unionByName(_nodes(parts)).unionByName(_nodes(leaves)), "trie")
        new = trie.select(F.col("key").alias("last"))
        open_ = stored(leaving.withColumn("last", F.element_at("path", F.col("length"))).join(new, "last", "left_anti")
                       .select("path", "sizes", "length", F.col("until").alias("at")), "trie-open")
        turns_left = open_.agg(F.max(F.col("length") - F.col("at"))).first()[0]
    return trie


def _digest_lists(batches):
    """SHA-256 of each key's texts joined by commas; rows come sorted by key."""
    key, running = None, None
    for batch in batches:
        done = []
        for now, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if running is not None and now == key:
                running.update(b",")
            else:
                if running is not None:
                    done.append((key, running.hexdigest()))
                key, running = now, hashlib.sha256()
            running.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done])], ["key", "ends_sha256"])
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])],
                                         ["key", "ends_sha256"])


def conversation_prefixes(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """A row for every distinct beginning that conversations have, the empty one
    included, as the node of a trie.

    ``turns`` is an array of structs (role, text) in order.  Columns: ``conv_id``,
    the smallest of the conversations that begin so; ``depth``, its turns;
    ``parent_conv_id``, that of the beginning one turn shorter (NULL for the root);
    ``n_convs``; ``n_children``; ``n_leaves``, childless nodes below or at it;
    ``saved_tokens``, what storing shared turns once saves below and at it, as
    (n_convs - 1) times the UTF-8 bytes of the last turn's text, summed; and
    ``ends_sha256``, over the ascending ids of the conversations that end there,
    joined by commas.

    A NULL array is one without turns, and NULL roles and texts are empty.
    Conversations without id take no part, and a repeated row counts once.  An
    empty table gives no rows, not even a root.
    """
    spark = conversations.sparkSession
    rows = input_columns(conversations, id=id_col, turns=turns_col).where("id is not null")
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turn = F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType))
    digests = F.transform(turn, lambda t: F.unhex(F.sha2(F.concat(
        F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256)))
    # Ids are gathered in ranges, so that thousands of equal conversations stay a few rows.
    whole = (rows.select("id", _prefixes(digests).alias("path"),
                         F.transform(turn, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"))
             .withColumn("key", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(b"")))
             .groupBy("key", F.shiftright(F.col("id").cast("long"), 12).alias("range"))
             .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.sort_array(F.collect_set("id")).alias("ids")))
    whole = stored(whole, "conversations")
    ended = stored(whole.groupBy("key").agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"),
        F.sum(F.size("ids")).alias("here"), F.min(F.get("ids", F.lit(0))).alias("least")), "distinct-conversations")
    trie = build_trie(ended)

    root = spark.range(1).select(F.lit(b"").alias("key"), F.lit(-1).alias("low"), F.lit(0).alias("depth"),
                                 F.array().cast("array<binary>").alias("path"), F.array().cast("array<bigint>").alias("sizes"))
    nodes = trie.select("key", "low", "depth", "path", "sizes").unionByName(root)
    parent = F.when(F.col("depth") > 0, F.coalesce(F.try_element_at("path", F.nullif("low", F.lit(0))), F.lit(b"")))
    nodes = nodes.withColumn("parent", parent)
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    nodes = (nodes.join(children, "key", "left").fillna(0, ["children"])
             .join(ended.select("key", "here", "least"), "key", "left"))
    nodes = stored(nodes, "trie-nodes")

    def above(up_to: Column) -> Column:
        """The keys of the prefixes of up to so many turns, the root's included."""
        return F.explode(F.concat(F.array(F.lit(b"")), F.slice("path", F.lit(1), up_to)))
    below = (nodes.select(above(F.col("depth")).alias("key"), "here", "least", (F.col("children") == 0).cast("long").alias("leaf"))
             .groupBy("key").agg(F.sum("here").alias("n_convs"), F.min("least").alias("conv_id"), F.sum("leaf").alias("n_leaves")))
    nodes = stored(nodes.drop("least").join(below, "key").where("n_convs is not null"), "trie-counts")
    edge = F.aggregate(F.slice("sizes", F.greatest("low", F.lit(0)) + 1, F.greatest(F.col("depth") - F.greatest("low", F.lit(0)), F.lit(0))),
                       F.lit(0).cast("long"), lambda a, b: a + b)
    saved = (nodes.where("depth > 0").select(above(F.col("low")).alias("key"), ((F.col("n_convs") - 1) * edge).alias("saved"))
             .groupBy("key").agg(F.sum("saved").alias("saved")))
    ends = (whole.select("key", "range", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").sortWithinPartitions("key", "range")
            .mapInArrow(_digest_lists, "key binary, ends_sha256 string"))
    upper = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("upper_id"))
    last = F.col("at") == F.col("depth")
    rest = F.aggregate(F.slice("sizes", F.greatest("at", F.lit(1)), F.col("depth") - F.greatest("at", F.lit(1)) + 1),
                       F.lit(0).cast("long"), lambda a, b: a + b)
    return (nodes.join(saved, "key", "left").join(ends, "key", "left").join(upper, "parent", "left")
            .withColumn("at", F.explode(F.sequence(F.col("low") + 1, F.col("depth"))))
            .select("conv_id", F.col("at").cast("long").alias("depth"),
                    F.when(F.col("at") == F.col("low") + 1, F.col("upper_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                    "n_convs", F.when(last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
                    (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.when(F.col("at") > 0, rest).otherwise(0)).alias("saved_tokens"),
                    F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256"))
                    .otherwise(F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
