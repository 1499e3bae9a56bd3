"""Removal of passages that occur more than once, by sparse suffix sorting.

Equal passages must be found among all suffixes of all texts.  Only suffixes at
content-chosen sample positions are sorted into buckets, at first by their
leading q-gram.  Buckets with several members are refined by identifiers of the
text at later offsets: first of the whole stretch of windows around a sample,
then, where that does not settle a stretch, of its blocks, and last of single
windows in the blocks where a match begins or ends.  A bucket is only ever
counted, never gathered, so a passage may occur any number of times.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.anchors import segments
from pitlane.llm.stored import input_columns, made, remove_made, stored
from pitlane.llm.textbytes import Chunk, Fingerprints, chunks, mix

GRAM = 128              # bytes in the q-gram that opens a bucket, at most a third of a window
BLOCK = 16              # windows in a block


def _salted(prints: np.ndarray, *salts: np.ndarray) -> np.ndarray:
    for i, salt in enumerate(salts, 1):
        prints = prints + salt.astype(np.uint64) * np.uint64((0x9E3779B97F4A7C15 * i) % 2**64 | 1)
    return mix(prints).view(np.int64)


def _sample(width: int):
    """Per segment: its row, bucket, identifier of all its text, and place."""
    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                prints = Fingerprints(chunk.data)
                s = segments(chunk, prints, width, min(GRAM, max(1, width // 3)))
                row = np.searchsorted(chunk.bounds, s.first, side="right") - 1
                start = chunk.bounds[row]
                code = _salted(prints.ranges(s.first, s.last + width), s.anchor - s.first, s.last - s.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(chunk.first + row)), pa.array(s.bucket.view(np.int64)),
                     pa.array(code), *(pa.array((x - start).astype(np.int32)) for x in (s.first, s.last, s.anchor))],
                    ["doc", "bucket", "code", "first", "last", "anchor"])
    return run


def _cut(width: int):
    """The text of each listed segment."""
    def run(batches):
        for batch in batches:
            doc, parts, texts = batch.column("doc"), batch.column("parts"), []
            rows, places = [], []
            for i, (text, listed) in enumerate(zip(batch.column("text"), parts.to_pylist())):
                data = (text.as_py() or "").encode()
                for p in listed:
                    rows.append(i)
                    places.append((p["first"], p["last"], p["anchor"], p["open"]))
                    texts.append(data[p["first"]:p["last"] + width])
            first, last, anchor, still_open = zip(*places) if places else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [doc.take(pa.array(rows, type=pa.int64())), *(pa.array(x, type=pa.int32()) for x in (first, last, anchor)),
                 pa.array(still_open, type=pa.bool_()), pa.array(texts, type=pa.binary())],
                ["doc", "first", "last", "anchor", "open", "part"])
    return run


def _places(batch: pa.RecordBatch, chunk: Chunk) -> tuple[np.ndarray, ...]:
    rows = slice(chunk.first, chunk.first + chunk.rows)
    return tuple(batch.column(c).to_numpy()[rows].astype(np.int64) for c in ("first", "last", "anchor"))


def _blocks(width: int):
    """Blocks of each segment, counted by distance from its sample.  ``inner``
    identifies what all windows of a block have in common, ``outer`` the text
    they cover together; ``outer`` is NULL where the segment holds only a part."""
    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column("part")):
                prints = Fingerprints(chunk.data)
                first, last, anchor = _places(batch, chunk)
                low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
                count = high - low + 1
                row = np.repeat(np.arange(chunk.rows), count)
                block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[row]
                # starts of the block's last and first window, from the chunk's start
                late = anchor[row] - block * BLOCK - first[row] + chunk.bounds[row]
                early = late - BLOCK + 1
                inner = _salted(prints.ranges(late, early + width), np.full(len(row), 1))
                whole = (early >= chunk.bounds[row]) & (late + width <= chunk.bounds[row + 1])
                outer = np.zeros(len(row), dtype=np.int64)
                outer[whole] = _salted(prints.ranges(early[whole], late[whole] + width), np.full(whole.sum(), 2))
                take = pa.array(chunk.first + row)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(take) for c in ("doc", "first", "open")),
                     pa.array(block.astype(np.int32)), pa.array(inner), pa.array(outer, mask=~whole)],
                    ["doc", "first", "open", "block", "inner", "outer"])
    return run


def _windows(width: int):
    """Every window of the listed blocks of each segment."""
    def run(batches):
        for batch in batches:
            listed = batch.column("blocks")
            for chunk in chunks(batch.column("part")):
                prints = Fingerprints(chunk.data)
                first, last, anchor = _places(batch, chunk)
                own = listed.slice(chunk.first, chunk.rows)
                count = np.array([len(x) for x in own.to_pylist()])
                row = np.repeat(np.arange(chunk.rows), count * BLOCK)
                block = np.repeat(own.flatten().to_numpy().astype(np.int64), BLOCK)
                at = anchor[row] - block * BLOCK - np.tile(np.arange(BLOCK), count.sum())
                inside = (at >= first[row]) & (at <= last[row])
                row, at = row[inside], at[inside]
                begin = at - first[row] + chunk.bounds[row]
                take = pa.array(chunk.first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(take), batch.column("open").take(take), pa.array(at.astype(np.int32)),
                     pa.array(_salted(prints.ranges(begin, begin + width)))], ["doc", "open", "at", "code"])
    return run


def repeated_ranges(docs: DataFrame, width: int) -> DataFrame:
    """(doc, start, end) of byte ranges, possibly overlapping, that make up all
    windows of ``width`` bytes which start at another place too.  ``docs`` has a
    key ``doc`` and ``text``."""
    doc = f"doc {docs.schema['doc'].dataType.simpleString()}"
    place = "first int, last int, anchor int"
    samples = stored(docs.mapInArrow(_sample(width), f"{doc}, bucket long, code long, {place}"), "samples")
    stretches = stored(
        samples.groupBy("bucket", "code").agg(
            F.count(F.lit(1)).alias("n"), F.first(F.struct("doc", "first", "last", "anchor")).alias("one")), "stretches")
    settled = samples.join(stretches.where("n > 1").select("code", "bucket"), ["code", "bucket"]).select(
        "doc", F.col("first").alias("start"), (F.col("last") + width).alias("end"))
    mixed = stretches.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # of each kind of stretch one goes on, as the others' equal
    parts = (stretches.join(mixed, "bucket").select("one.*", (F.col("n") == 1).alias("open"))
             .groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor", "open")).alias("parts")))
    cut = stored(docs.join(parts, "doc").select("doc", "parts", "text").mapInArrow(
        _cut(width), f"{doc}, {place}, open boolean, part binary"), "stretch-texts")
    blocks = stored(cut.mapInArrow(
        _blocks(width), f"{doc}, first int, open boolean, block int, inner long, outer long"), "blocks")

    def repeated(column: str) -> DataFrame:
        return (blocks.where(f"{column} is not null").groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(column, F.lit(True).alias(f"{column}_again")))
    # windows of a block can only repeat if what they share does
    judged = stored(blocks.join(repeated("inner"), "inner").join(repeated("outer"), "outer", "left")
                    .select("doc", "first", "block", "open", "inner", F.col("outer_again").isNotNull().alias("all")), "judged")
    spans = (judged.where("open and `all`").join(cut.select("doc", "first", "last", "anchor"), ["doc", "first"])
             .select("doc", F.greatest("first", F.expr(f"anchor - block * {BLOCK} - {BLOCK - 1}")).alias("start"),
                     (F.least("last", F.expr(f"anchor - block * {BLOCK}")) + width).alias("end")))
    # a settled block goes on only as the possible partner of an open one
    wanted = judged.where("open and not `all`").select("inner").distinct()
    unsure = judged.join(wanted, "inner", "left_semi").groupBy("doc", "first").agg(F.collect_list("block").alias("blocks"))
    windows = stored(cut.join(unsure, ["doc", "first"]).select("doc", "first", "last", "anchor", "open", "part", "blocks")
                     .mapInArrow(_windows(width), f"{doc}, open boolean, at int, code long"), "windows")
    again = windows.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")
    single = windows.where("open").join(again, "code").select(
        "doc", F.col("at").alias("start"), (F.col("at") + width).alias("end"))
    return settled.unionByName(spans).unionByName(single)


def _keep(data: bytes, ranges: list) -> tuple[list[bytes], int, int]:
    """What is left, bytes removed and maximal runs removed."""
    left, at, removed, runs, end = [], 0, 0, 0, -1
    for r in sorted(ranges, key=lambda r: (r["start"], r["end"])):
        if r["start"] > end:
            left.append(data[at:r["start"]])
            runs += 1
            at = end = r["start"]
        if r["end"] > end:
            removed += r["end"] - end
            at = end = r["end"]
    left.append(data[at:])
    return left, removed, runs


def remove_repeated_passages(docs: DataFrame, width: int = 400, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with the text cut, and ``removal`` = (n_bytes,
    n_removed, n_spans, kept_sha256).

    A byte goes if a string of ``width`` bytes that covers it also starts
    anywhere else, in the same text or another; every copy goes, and strings are
    judged on the texts as given.  A cut inside a letter of several bytes leaves
    a replacement sign in the text; sizes and digest are of the exact bytes.
    NULL counts as an empty text and stays NULL; repeated rows are copies of each
    other.  Texts shorter than ``width`` bytes stay as they are.
    """
    text = F.col(f"`{text_col}`")
    key = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("print")).alias("doc")
    before = set(made)
    ranges = repeated_ranges(input_columns(docs, id=id_col, text=text_col).select(
        F.struct("id", F.xxhash64("text").alias("print")).alias("doc"), "text"), width)
    listed = stored(ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")
    remove_made(docs.sparkSession, [path for path in made if path not in before], listed)
    held = docs.select(key, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("held"),
                       text.alias("text")).join(listed, "doc", "left").select("held", "text", "ranges")

    def run(batches):
        for batch in batches:
            texts, found = [], []
            for text, cuts in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                text = text.as_py()
                data = (text or "").encode()
                left, removed, runs = _keep(data, cuts or [])
                rest = b"".join(left)
                texts.append(text if not runs else rest.decode("utf-8", "replace"))
                found.append({"n_bytes": len(data), "n_removed": removed, "n_spans": runs,
                              "kept_sha256": hashlib.sha256(rest).hexdigest()})
            yield pa.RecordBatch.from_arrays([batch.column("held"), pa.array(texts, type=pa.string()), pa.array(
                found, type=pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                       ("kept_sha256", pa.string())]))], ["held", "text", "removal"])
    kind = held.schema["held"].dataType.simpleString()
    out = held.mapInArrow(run, f"held {kind}, text string, removal struct<n_bytes:long,n_removed:long,"
                               "n_spans:long,kept_sha256:string>")
    return out.select(*(F.col("text").alias(c) if c == text_col else F.col("held")[c].alias(c)
                        for c in docs.columns), "removal")


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to passages of 400 bytes found elsewhere."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    return stored(remove_repeated_passages(docs).select("doc_id", "removal.*"), "passages")
