"""Readers for landing files and landing tables.

Every read passes a declared schema (no inference).  Strict reads use
``FAILFAST``; note Spark parses lazily, so a malformed value surfaces when the
column is actually read (every load here reads every column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.sources import schemas

CORRUPT = "_corrupt_record"
ANY_BATCH = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"      # folder names of batches, as a path pattern


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             mode: str = "FAILFAST", check_header: bool = True) -> DataFrame:
    """Header CSV bound to ``schema``; header names are checked against it."""
    return (spark.read.schema(schema)
                 .option("header", True)
                 .option("mode", mode)
                 .option("enforceSchema", not check_header)
                 .option("emptyValue", "")
                 .csv(path))


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    mode: str = "FAILFAST") -> DataFrame:
    """One JSON object per line; missing fields read as NULL."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType,
                        mode: str = "FAILFAST") -> DataFrame:
    """Files each holding one JSON document; a top-level array gives a row
    per element.  Such files cannot be split, so prefer many moderate files."""
    return (spark.read.schema(schema).option("mode", mode)
                 .option("multiLine", True).json(path))


def scan_lenient(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "jsonl") -> DataFrame:
    """Read keeping malformed lines aside instead of failing.

    Returns the declared columns plus ``_corrupt_record``: NULL on good
    lines, the raw line on malformed ones.  The corrupt column is cached
    implicitly by being selected together with the data columns.
    """
    lenient = T.StructType(list(schema.fields)
                           + [T.StructField(CORRUPT, T.StringType(), True)])
    reader = (spark.read.schema(lenient).option("mode", "PERMISSIVE")
                   .option("columnNameOfCorruptRecord", CORRUPT))
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json_multiline":
        return reader.option("multiLine", True).json(path)
    return reader.json(path)


def with_lineage(df: DataFrame, now=None) -> DataFrame:
    """Add ``ingestion_timestamp`` (one value per run) and ``data_source``,
    the file each row came from."""
    now = now if now is not None else F.current_timestamp()
    return df.withColumns({"ingestion_timestamp": now,
                           "data_source": F.col("_metadata.file_path")})


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``.  A column of
    ``schema`` that the table lacks raises; Spark alone would read it as NULL."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    stored = spark.read.parquet(path)
    if schema is None:
        return stored
    if missing := sorted(set(schema.names) - set(stored.columns)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


LANDING_SCHEMAS: dict[str, T.StructType] = {
    "circuits": schemas.with_batch(schemas.CIRCUITS),
    "races": schemas.with_batch(schemas.RACES),
    "constructors": schemas.with_batch(schemas.CONSTRUCTORS),
    "drivers": schemas.with_batch(schemas.DRIVERS),
    "race_results": schemas.with_batch(schemas.RESULTS),
    "sprint_results": schemas.with_batch(schemas.SPRINTS),
    "nationality_regions": schemas.NATIONALITY_REGIONS,
    "landing_files": schemas.LANDING_FILES,
    "batch_control": schemas.BATCH_CONTROL,
    "batch_events": schemas.BATCH_EVENTS,
}


class LandingTables:
    """Landing feeds kept as Parquet tables with a ``batch_id`` column.

    ``read(name, batch_id)`` filters on ``batch_id``; the predicate reaches
    the Parquet scan as a pushed filter.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def read(self, name: str, batch_id: str | None = None) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name, LANDING_SCHEMAS.get(name))
        if batch_id is not None:
            return df.where(F.col("batch_id") == batch_id)
        return df

    def read_with_lineage(self, name: str, batch_id: str | None = None,
                          now=None) -> DataFrame:
        return with_lineage(self.read(name, batch_id), now)

    def listing(self) -> DataFrame:
        """The listing of landing files: ``path, size_bytes, modified_at``."""
        return self.read("landing_files")


class LandingFiles:
    """Landing feeds as files: ``<root>/<batch_id>/<entity files>``.

    CSV for circuits and races, JSON lines for constructors, drivers and
    race results, multi-line JSON for sprints.  ``batch_id`` comes from the
    folder name; folders that are no batches are left out.  The region lookup
    is kept by hand in ``<root>/nationality_regions.csv``.
    """

    def __init__(self, spark: SparkSession, root: str, mode: str = "FAILFAST"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mode = mode

    def _scan(self, entity, path: str) -> DataFrame:
        if entity.fmt == "csv":
            return scan_csv(self.spark, path, entity.schema, self.mode)
        if entity.fmt == "json_multiline":
            return scan_json_multiline(self.spark, path, entity.schema, self.mode)
        return scan_json_lines(self.spark, path, entity.schema, self.mode)

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _found(self, pattern: str) -> bool:
        fs, hpath = self._fs(pattern)
        return bool(fs.globStatus(hpath))

    def read(self, name: str, batch_id: str | None = None) -> DataFrame:
        """One feed's rows, of all batches or of one.

        A batch may lack a feed, which then has no rows.  A batch without a
        folder, and a feed without a file in any batch, raise.
        """
        return self._read(name, batch_id).drop("data_source")

    def read_with_lineage(self, name: str, batch_id: str | None = None,
                          now=None) -> DataFrame:
        now = now if now is not None else F.current_timestamp()
        rows = self._read(name, batch_id)
        return rows.select(*[c for c in rows.columns if c != "data_source"],
                           now.alias("ingestion_timestamp"), "data_source")

    def _read(self, name: str, batch_id: str | None) -> DataFrame:
        from pitlane.plans.entities import ENTITIES
        if name == "nationality_regions":
            return scan_csv(self.spark, f"{self.root}/{name}.csv", LANDING_SCHEMAS[name], self.mode)
        entity = ENTITIES[name]
        folder = f"{self.root}/{batch_id or ANY_BATCH}"
        if self._found(f"{folder}/{entity.files}"):
            source = F.col("_metadata.file_path")
            return self._scan(entity, f"{folder}/{entity.files}").withColumns({
                "batch_id": F.regexp_extract(source, r"/(\d{4}-\d{2})/", 1),
                "data_source": source})
        if batch_id is None or not self._found(folder):
            raise FileNotFoundError(f"no landing files of {name} in {folder}")
        return self.spark.createDataFrame([], entity.schema).withColumns({
            "batch_id": F.lit(batch_id), "data_source": F.lit(None).cast("string")})

    def listing(self) -> DataFrame:
        """The files below the root: ``path`` (from ``landing/`` on),
        ``size_bytes`` and ``modified_at``.  No file is opened."""
        fs, hpath = self._fs(self.root)
        start = len(fs.makeQualified(hpath).toString()) + 2
        files = (self.spark.read.format("binaryFile")
                     .option("recursiveFileLookup", True).load(self.root))
        return files.select(
            F.concat(F.lit("landing/"), F.col("path").substr(start, 1 << 30)).alias("path"),
            F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
