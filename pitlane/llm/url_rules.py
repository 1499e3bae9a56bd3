"""URL filter: stated host and path rules, and rules mined from what they label.

Stated rules decide the URLs they fit.  Those URLs, labelled with their
verdicts, are mined by FP-growth for combinations of URL tokens that go with a
verdict; the combinations that are frequent and sure enough then judge the
URLs that no stated rule fits.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.stored import input_columns, stored

# (verdict, host, path): fits the host and its subdomains below the path
STATED_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
                ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _stated(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, at, below in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1:])):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(below)
        found = F.when(fits, F.struct(F.lit(at + below).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens that say where they stand: scheme, host labels, path
    segments and query keys."""
    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(
        marked("scheme ", F.array(F.regexp_extract(url, r"^(\w+)://", 1))),
        marked("host ", F.split(host, r"\.")), marked("path ", F.split(path, "/")), marked("query ", keys)))


def mine_rules(labelled: DataFrame, least_support: float = 0.01, least_confidence: float = 0.9) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from rows of ``tokens`` and
    ``verdict``.  ``least_support`` bounds the number of rules whatever the
    number of rows: each token combination covers that share of them."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return (model.associationRules
            .where(verdict.startswith("verdict ") & ~F.exists("antecedent", lambda x: x.startswith("verdict ")))
            .select(F.array_sort("antecedent").alias("tokens"),
                    F.substring_index(verdict, " ", -1).alias("verdict"), "confidence", "support"))


def prune_rules(rules: DataFrame) -> DataFrame:
    """Rules without those that never decide: if fewer of its tokens already make
    a rule at least as sure, that one applies wherever the longer does, and wins.
    The shorter rule is found through its first token."""
    longer = rules.select(F.col("tokens").alias("all"), F.col("confidence").alias("sure"),
                          F.explode("tokens").alias("token"))
    beaten = (rules.withColumn("token", F.col("tokens")[0]).join(longer, "token")
              .where((F.size("tokens") < F.size("all")) & (F.col("confidence") >= F.col("sure"))
                     & (F.size(F.array_except("tokens", "all")) == 0))
              .select(F.col("all").alias("tokens")).distinct())
    return rules.join(beaten, "tokens", "left_anti")


def match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """(key, verdict) for rows of ``key`` and ``tokens`` that hold all tokens of
    a rule: the surest one decides, then the more frequent, the one of fewer
    tokens, and ``block`` before others.  An index from token to rules finds
    them; a rule applies once as many of its tokens are met as it has."""
    index = rules.select(F.xxhash64("tokens").alias("rule"), F.size("tokens").alias("needed"),
                         "verdict", "confidence", "support", F.explode("tokens").alias("token"))
    met = (rows.select("key", F.explode("tokens").alias("token")).join(index, "token")
           .groupBy("key", "rule", "needed", "verdict", "confidence", "support")
           .agg(F.count(F.lit(1)).alias("met")).where("met = needed"))
    order = F.struct("confidence", "support", -F.col("needed"), F.col("verdict") == "block")
    return met.groupBy("key").agg(F.max_by("verdict", order).alias("mined"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = STATED_RULES,
               least_support: float = 0.01, least_confidence: float = 0.9) -> DataFrame:
    """Per row: id, ``host``, ``path``, ``rule`` (the stated rule that decided,
    else NULL) and ``verdict`` (``block`` or ``allow``).

    URLs that neither a stated nor a mined rule fits are allowed, as are NULL
    URLs and those without ``://``.  Repeated URLs are judged once.
    """
    rows = input_columns(pages, id=id_col, url=url_col)
    host, path = host_and_path(F.col("url"))
    rows = stored(rows.withColumn("host", host).withColumn("path", path)
                  .withColumn("stated", _stated(rules, F.col("host"), F.col("path"))), "urls")
    tokens = url_tokens(F.col("host"), F.col("path"), F.col("url"))
    labelled = rows.where("stated is not null").select(tokens.alias("tokens"), F.col("stated.verdict").alias("verdict"))
    mined = stored(prune_rules(stored(mine_rules(labelled, least_support, least_confidence), "mined")), "url-rules")
    open_urls = (rows.where("stated is null and url is not null").select("url", tokens.alias("tokens"))
                 .distinct().select(F.col("url").alias("key"), "tokens"))
    verdicts = match_rules(open_urls, mined).withColumnRenamed("key", "url")
    return rows.join(verdicts, "url", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(os.path.join(sf_dir, "pages.parquet")))
