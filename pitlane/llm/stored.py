"""Steps that are computed once, stored in the shared folder and read back.

A stored step survives lost executors without recomputing what came before,
and later branches read it instead of repeating its work.  The folder is a new
one below ``spark.checkpoint.dir`` for every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import fresh_folder

#: Folders made by this process, oldest first.
made: list[str] = []

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, rows_per_batch: int = 512, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` and return it as a table.  Python steps in it receive at
    most ``rows_per_batch`` rows at once, so that long texts fit in memory.
    With ``free_shuffles`` its shuffle files go as soon as it is written."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    made.append(path)
    wanted = {_BATCH: str(rows_per_batch)} | ({_FREE: "true"} if free_shuffles else {})
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark, rows: int = 512) -> None:
    """Have Python steps of tables that are yet to be written receive few rows at
    once; holds for the session."""
    spark.conf.set(_BATCH, str(rows))


def remove_made(spark, folders: list[str], needed_by: DataFrame) -> None:
    """Remove those of ``folders`` that :func:`stored` made and ``needed_by``
    doesn't read."""
    read = needed_by.inputFiles()
    for path in [f for f in folders if f in made]:
        name = path.rsplit("/", 1)[-1]
        if not any(f"/{name}/" in f for f in read):
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
            made.remove(path)


def spread(df: DataFrame, *keys) -> DataFrame:
    """Deal rows by key over all shuffle partitions.  A fixed count keeps
    small but compute-heavy rows from being merged into a few tasks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def input_columns(df: DataFrame, **names: str) -> DataFrame:
    """The needed columns under fixed names, whatever else ``df`` holds."""
    return df.select(*(F.col(f"`{source}`").alias(name) for name, source in names.items()))
