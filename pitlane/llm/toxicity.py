"""Toxicity scores from a linear classifier on character n-grams.

Every n-gram seen in labelled texts gets a naive Bayes weight, the log ratio of
its frequencies in toxic and in clean texts.  A logistic regression is fitted to
the presence of the telling n-grams scaled by these ratios, so rare but clear
signs weigh more than common ones.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.stored import input_columns, stored
from pitlane.llm.textbytes import LOWER, SPACE, Chunk, Fingerprints, chunks

WIDTHS = (4, 5)         # bytes in an n-gram
SLOTS = 22              # n-grams are told apart by this many bits


def _grams(chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per width: start positions and slots of all n-grams inside texts, with
    A-Z lower-cased and any white space as a blank."""
    data = LOWER[chunk.data]
    data[SPACE[data]] = 32
    prints = Fingerprints(data)
    out = []
    for width in WIDTHS:
        slots = (prints.windows(width) >> np.uint64(64 - SLOTS)).astype(np.int64)
        inside = np.ones(len(slots), dtype=bool)
        for back in range(1, width):            # windows that run over a text's end
            cut = chunk.bounds[1:] - back
            inside[cut[(cut >= 0) & (cut < len(slots))]] = False
        at = np.flatnonzero(inside)
        out.append((at, slots[at]))
    return out


def _present(chunk: Chunk, numbers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of each distinct n-gram of each text; with ``numbers``, the
    table slot -> number + 1, only those with a number, as (text, number)."""
    codes = []
    for at, slots in _grams(chunk):
        if numbers is not None:
            slots = numbers[slots]
            hit = np.flatnonzero(slots)
            at, slots = at[hit], slots[hit].astype(np.int64) - 1
        text = np.searchsorted(chunk.bounds, at, side="right") - 1
        codes.append((text << SLOTS) | slots)
    distinct = np.unique(np.concatenate(codes))
    return distinct >> SLOTS, distinct & ((1 << SLOTS) - 1)


def _count(batches):
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for chunk in chunks(batch.column("text")):
            text, slot = _present(chunk)
            seen, place, total = np.unique(slot, return_inverse=True, return_counts=True)
            bad = np.bincount(place, weights=toxic[chunk.first + text], minlength=len(seen)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(bad), pa.array(total - bad)],
                                             ["slot", "toxic", "clean"])


def _fit(rows: np.ndarray, columns: np.ndarray, ratio: np.ndarray, labels: np.ndarray,
         penalty: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on features present at (row, column) with the value
    ``ratio[column]``, by accelerated gradient steps."""
    n, values = len(labels), ratio[columns]
    per_row = np.bincount(rows, weights=values * values, minlength=n)
    step = 4 / (1 + np.max(per_row, initial=0) + 4 * penalty)
    weights = ahead = np.zeros(len(ratio) + 1)
    for t in range(rounds):
        score = np.bincount(rows, weights=values * ahead[columns], minlength=n) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels
        slope = np.append(np.bincount(columns, weights=values * error[rows], minlength=len(ratio)) / n
                          + penalty * ahead[:-1], error.mean())
        new = ahead - step * slope
        ahead, weights = new + t / (t + 3) * (new - weights), new
    return weights[:-1] * ratio, float(weights[-1])


class Model:
    """Weights of the telling n-grams, by number, and a starting score."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray, start: float):
        self.slots, self.weights, self.start = slots, weights, start

    def scorer(self):
        numbers = np.zeros(1 << SLOTS, dtype=np.uint16)
        numbers[self.slots] = np.arange(1, len(self.slots) + 1)

        def score(column: pa.Array) -> np.ndarray:
            parts = [np.zeros(0)]
            for chunk in chunks(column):
                text, number = _present(chunk, numbers)
                parts.append(self.start + np.bincount(text, weights=self.weights[number], minlength=chunk.rows))
            return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -500, 500)))
        return score


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most_rows: int = 20_000, features: int = 4096,
          smoothing: float = 1.0) -> Model:
    """Fit on about ``most_rows`` labelled texts, chosen by a hash of the id;
    fewer where there are fewer.  An id labelled more than once is toxic if any
    label says so.  Without any labelled text every score is one half."""
    rows = input_columns(docs, id=id_col, text=text_col)
    known = (input_columns(labels, id=id_col, toxic=label_col).where("id is not null and toxic is not null")
             .groupBy("id").agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic")))
    total = known.count()
    share = min(1.0, most_rows / max(1, total))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # at most about most_rows pairs of id and flag: bounded by the parameter
    sample = stored(rows.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = counts.get(True, 0), counts.get(False, 0)
    if not bad or not good:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0 if not bad + good else (4.0 if bad else -4.0))
    grams = (stored(sample.mapInArrow(_count, "slot long, toxic long, clean long"), "grams")
             .groupBy("slot").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    seen = F.col("t") + F.col("c")
    surprise = F.pow(F.col("t") - seen * (bad / (bad + good)), 2) / seen
    best = grams.orderBy(F.desc(surprise), "slot").limit(features).collect()
    slots = np.array([r["slot"] for r in best])
    t, c = (np.array([r[x] for r in best], dtype=float) + smoothing for x in "tc")
    ratio = np.log(t / (bad + 2 * smoothing)) - np.log(c / (good + 2 * smoothing))
    numbers = np.zeros(1 << SLOTS, dtype=np.uint16)
    numbers[slots] = np.arange(1, len(slots) + 1)

    def present(batches):
        for batch in batches:
            flags = batch.column("toxic").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                text, number = _present(chunk, numbers)
                cuts = np.searchsorted(text, np.arange(1, chunk.rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.astype("<u2").tobytes() for x in np.split(number, cuts)], type=pa.binary()),
                     pa.array(flags[chunk.first:chunk.first + chunk.rows])], ["numbers", "toxic"])
    found = stored(sample.mapInArrow(present, "numbers binary, toxic boolean"), "telling").toPandas()
    hits = [np.frombuffer(x, "<u2") for x in found["numbers"]]
    rows_of = np.repeat(np.arange(len(hits)), [len(x) for x in hits])
    weights, start = _fit(rows_of, np.concatenate(hits).astype(np.int64), ratio, found["toxic"].to_numpy(dtype=float))
    return Model(slots, weights, start)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, judged on whole texts; NULL and empty
    texts get the score of a text without any telling n-gram."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        score = shared.value.scorer()
        for batch in batches:
            found = pa.array(score(batch.column("_text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in range(batch.num_columns - 1)), found],
                [*batch.schema.names[:-1], "toxicity"])
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema
    return docs.withColumn("_text", F.col(f"`{text_col}`")).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id", parts: int = 5):
    """Whether a row's labels are kept from training."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % parts == 0, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).where(~held_out())
    light = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = stored(score_texts(light, train(docs, labels)).drop("text"), "toxicity")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
