"""The stages of the corpus preparation on small stored tables."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


DOCS = "doc_id long, text string, lang string, source string, n_chars int, doc string"


def test_near_duplicates_lose_no_distinct_text(spark):
    words = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)]
    rows = [(1, words[0]), (1, words[1]), (2, words[1]), (2, words[2]), (3, words[3] + " end"), (4, words[3]),
            (None, words[4]), (None, words[5]), (5, words[5]), (6, None), (7, None), (8, ""), (4, words[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in got.collect()))) == sorted(map(str, [
        (1, words[0]), (1, words[1]), (2, words[2]), (3, words[3] + " end"), (None, words[4]), (5, words[5]),
        (6, None), (7, None), (8, "")]))
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_passages_of_just_over_fifty_words_go(spark):
    rng = random.Random(2)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshr", k=rng.choice([2, 3, 4, 5, 6, 8]))) for _ in range(n))
    passage = prose(53)
    rows = [(i, f"{prose(80)} {passage} {prose(60)}") for i in range(4)] + [(9, prose(200)), (10, None), (11, ""), (12, passage)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], DOCS)
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert all(passage[30:-30] not in got[i] and len(got[i]) > 500 for i in range(4))
    assert (got[9], got[10], got[11]) == (rows[4][1], None, "") and 12 not in got


def test_tokens_keep_the_written_order(spark, tmp_path):
    # later files are larger, and Spark reads large files first
    written = spark.range(0, 40, numPartitions=4).select(
        ((F.col("id") * 7) % 40).alias("doc_id"), F.expr("repeat(uuid(), int(1 + id * id))").alias("text"))
    written.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    wanted = [i * 7 % 40 for i in range(40)]
    assert [r["doc_id"] for r in docs.collect()] != wanted
    corpus_pipeline.tokenise(spark, docs, "").write.parquet(str(tmp_path / "tokens"))
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    assert [r["doc_id"] for r in tokens.orderBy("place").collect()] == wanted
