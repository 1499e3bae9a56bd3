"""The distributed rank equals a plain one on enough rows to fill many ranges."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.operators.ranking import global_rank


def test_global_rank_equals_rank_in_one_window(spark):
    scores = spark.range(200_000).select("id", F.floor(F.rand(3) * 150_000).alias("score"))
    plain = F.rank().over(Window.orderBy(F.desc("score")))
    ranked = global_rank(scores, "score", partitions=16).withColumn("plain", plain)
    assert ranked.where("rank <> plain").count() == 0
    assert ranked.count() == 200_000
