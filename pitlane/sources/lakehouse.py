"""Layered table store on plain Parquet.

A lakehouse is a root folder with one sub-folder per layer (``bronze``,
``silver``, ``gold``, ``control``) and one table per folder.  Large tables are
partitioned (bronze by ``batch_id``, results and the fact by ``season``) so a
batch or a set of seasons can be rewritten without touching the rest.

Replacing a whole table writes its rows to a new numbered folder.  The newest
folder that Spark has marked as written (``_SUCCESS``) holds the table, so a
write that breaks off leaves the table as it was, and a query may read the table
that it replaces.  Folders written by the same :class:`Lakehouse` object are
removed once replaced; those of earlier runs stay.

Few rows can be merged into a large partitioned table without rewriting its
partitions (:meth:`Lakehouse.merge`): new keys are appended, and rows whose key is
stored already go to a small table beside it, which reading puts in place of the
stored ones.  Once these corrections grow large, the table is written anew.

Partition rewrites use Spark's dynamic partition overwrite.  Breaking off while
it swaps partitions in can lose some of them; a load that is resumed rebuilds
them (see :mod:`pitlane.plans.loads`).  The store takes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.upsert import KEY_HASH, add_audit_stamps, upsert, upsert_few, with_key_hash

LAYERS = ("bronze", "silver", "gold", "control")
# Types of partition columns, which folder names don't tell.
PARTITION_TYPES = {"batch_id": T.StringType(), "season": T.IntegerType(),
                   "key_bucket": T.IntegerType(), "epoch_id": T.LongType()}
# Batches rewrite stored partitions again and again, so files are kept small.
COMPRESSION = "zstd"
#: Partitions that a task may write side by side.  Without it Spark sorts all rows of
#: the task by partition first, which spills once a task reads much of a large table.
OPEN_PARTITIONS = 100
#: Corrections are kept apart up to this part of the table's own size.
CORRECTIONS_SHARE = 0.25


def parts_predicate(parts: dict[int, list[int]]):
    """Filter on the touched (season, bucket) partitions; prunes statically."""
    cond = F.lit(False)
    for season, buckets in sorted(parts.items()):
        cond = cond | ((F.col("season") == season) & F.col("key_bucket").isin(sorted(buckets)))
    return cond


def corrected(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """``rows`` with those replaced whose key has a correction.  Corrections start
    with the key and its hash; they hold every row of the table with that hash, so
    a chance match loses nothing."""
    keys = corrections.columns[:corrections.columns.index(KEY_HASH)]
    kept = with_key_hash(rows, keys).join(corrections.select(KEY_HASH), KEY_HASH, "left_anti")
    return kept.select(*rows.columns).unionByName(corrections.select(*rows.columns))


class Lakehouse:
    """Tables ``<root>/<layer>/<name>`` with replace, overwrite and append."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0":       # unless the session sets it
            spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)
        self._made: set[str] = set()            # folders of rows written by this object
        self._schemas: dict[str, T.StructType] = {}     # by folder of rows
        self._registered: set[tuple[str, str]] = set()
        self._planned: dict[tuple[str, str], list[str]] = {}    # partitioning of tables without rows

    # -- folders ---------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []

    def current(self, layer: str, name: str) -> str | None:
        """The folder of the table's rows, or None when it was never written."""
        table = self.path(layer, name)
        for folder in sorted(self._children(table), reverse=True):
            fs, mark = self._fs(f"{table}/{folder}/_SUCCESS")
            if fs.exists(mark):
                return f"{table}/{folder}"
        return None

    def partition_columns(self, folder: str) -> list[str]:
        """The partition columns that a folder's rows are stored by."""
        columns = []
        while found := [c for c in self._children(folder) if "=" in c]:
            columns.append(found[0].split("=")[0])
            folder = f"{folder}/{found[0]}"
        return columns

    def partitions(self, layer: str, name: str) -> dict[int, set[int]]:
        """The stored partitions of a table kept by season and key bucket, as
        ``{season: buckets}``, taken from its folders."""
        folder = self.current(layer, name)
        return {int(season.split("=")[1]): {int(b.split("=")[1]) for b in self._children(f"{folder}/{season}") if "=" in b}
                for season in self._children(folder) if "=" in season}

    def _corrections(self, layer: str, name: str) -> str:
        """The name of the table with the corrections to a table's current folder."""
        return f"{name}_corrections/{self.current(layer, name).rsplit('/', 1)[1]}"

    def _bytes(self, folder: str) -> int:
        fs, hpath = self._fs(folder)
        return fs.getContentSummary(hpath).getLength()

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    # -- reads ---------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        df = self.read_or_none(layer, name)
        if df is None:
            raise LookupError(f"no table {layer}.{name} in {self.root}")
        return df

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        """The table, or None when it was never written; a table that can't be
        read raises."""
        folder = self.current(layer, name)
        if folder is None:
            return None
        corrections = self.current(layer, self._corrections(layer, name))
        rows = self._rows(folder)
        return corrected(rows, self._rows(corrections)) if corrections else rows

    def _rows(self, folder: str) -> DataFrame:
        if folder not in self._schemas:
            parts = self.partition_columns(folder)
            self._schemas[folder] = T.StructType([
                T.StructField(f.name, PARTITION_TYPES.get(f.name, f.dataType) if f.name in parts else f.dataType)
                for f in self.spark.read.parquet(folder).schema.fields])
        return self.spark.read.schema(self._schemas[folder]).parquet(folder)

    # -- writes --------------------------------------------------------------
    def _clustered(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Bring the rows of a partition together before a partitioned write.

        Otherwise every task would write a file into every partition.  Spark
        rebalances by measured sizes: a very large partition still splits over
        several tasks, and small ones share one.
        """
        return df.hint("rebalance", *[F.col(c) for c in partition_by])

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: Sequence[str] = (), gathered: bool = False) -> None:
        """Create or wholly replace a table; ``df`` may read the old rows.

        Rows that are ``gathered``, so that a task holds few partitions, as when
        they are read from a table kept by the same columns, are written where
        they are instead of being moved first.
        """
        table, old = self.path(layer, name), self.current(layer, name)
        replaced = [old, self.current(layer, self._corrections(layer, name))] if old else []
        numbers = [int(c.split("-")[1]) for c in self._children(table) if c.startswith("rows-")]
        folder = f"{table}/rows-{max(numbers, default=0) + 1:06d}"
        if partition_by:
            ((df if gathered else self._clustered(df, partition_by)).write
                 .partitionBy(*partition_by).parquet(folder, compression=COMPRESSION))
            if not self.partition_columns(folder):      # no rows: keep the columns at least
                self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(folder)
        else:
            df.write.parquet(folder, compression=COMPRESSION)
        self._made.add(folder)
        self._schemas[folder] = T.StructType(
            [T.StructField(f.name, f.dataType) for f in df.schema.fields if f.name not in partition_by]
            + [T.StructField(c, df.schema[c].dataType) for c in partition_by])
        if (layer, name) in self._registered:
            self._register_table(layer, name)
        for gone in self._made.intersection(replaced):
            fs, hpath = self._fs(gone)
            fs.delete(hpath, True)
            self._made.remove(gone)

    def _partitioned(self, layer: str, name: str) -> str | None:
        """The folder to rewrite partitions in, None while it has none."""
        folder = self.current(layer, name)
        return folder if folder and self.partition_columns(folder) else None

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str,
                             partition_by: Sequence[str],
                             parts: dict[int, set[int]] | None = None,
                             gathered: bool = False) -> None:
        """Replace only the partitions present in ``df``, and empty those of
        ``parts`` (seasons and their key buckets) that it has no rows for.
        ``gathered`` rows stay where they are, as in :meth:`write`.

        Dynamic partition overwrite writes the job's files to a staging
        folder and swaps the touched partitions in at commit, after every
        task has finished reading, so ``df`` may read the table it replaces.
        """
        folder = self._partitioned(layer, name)
        if folder is None:
            self.write(df, layer, name, partition_by, gathered)
            return
        corrections = self.read_or_none(layer, self._corrections(layer, name))
        if parts or corrections is not None:
            self.write(df, "staging", f"{layer}_{name}", partition_by, gathered)
            df, filled = self.read("staging", f"{layer}_{name}"), self.partitions("staging", f"{layer}_{name}")
            empty = self.spark.createDataFrame([], df.drop(*partition_by).schema)
            for season, buckets in (parts or {}).items():
                for bucket in buckets - filled.get(season, set()):
                    empty.write.mode("overwrite").parquet(f"{folder}/season={season}/key_bucket={bucket}")
            gathered = True
        ((df if gathered else self._clustered(df, partition_by)).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(folder, compression=COMPRESSION))
        if corrections is not None:     # those to the replaced partitions are part of df
            rest = corrections.where(~parts_predicate(filled) & ~parts_predicate(parts or {}))
            self.write(rest, layer, self._corrections(layer, name))

    def merge(self, source: DataFrame, layer: str, name: str, keys: Sequence[str],
              partition_by: Sequence[str], version: str | None = None, now=None) -> None:
        """Upsert ``source`` into a partitioned table, as :func:`upsert` does, and
        write no more than the rows that are new or met.

        New rows are appended first: a merge that breaks off can be repeated.  Tables
        registered for SQL are written whole, as SQL reads their files alone.
        """
        target, folder = self.read(layer, name), self._partitioned(layer, name)
        now = now if now is not None else F.current_timestamp()
        if folder is None or (layer, name) in self._registered:
            self.write(upsert_few(target, source, keys, partition_by, version=version, now=now),
                       layer, name, partition_by, gathered=True)
            return
        incoming = with_key_hash(source, keys, target)
        self.write(with_key_hash(target, keys).join(incoming.select(KEY_HASH), KEY_HASH, "left_semi"),
                   "staging", f"{layer}_{name}_met")
        met = self.read("staging", f"{layer}_{name}_met")
        hashes = met.select(KEY_HASH)
        new = add_audit_stamps(incoming.join(hashes, KEY_HASH, "left_anti"), now).select(*target.columns)
        new.write.mode("append").partitionBy(*partition_by).parquet(folder, compression=COMPRESSION)
        if met.isEmpty():
            return
        merged = upsert(met.drop(KEY_HASH), incoming.join(hashes, KEY_HASH, "left_semi"), keys, version=version, now=now)
        others = [c for c in target.columns if c not in keys]
        changed, corrections = with_key_hash(merged, keys).select(*keys, KEY_HASH, *others), self._corrections(layer, name)
        earlier = self.read_or_none(layer, corrections)
        if earlier is not None:
            changed = changed.unionByName(earlier.join(hashes, KEY_HASH, "left_anti"))
        self.write(changed, layer, corrections)
        if self._bytes(self.current(layer, corrections)) > CORRECTIONS_SHARE * self._bytes(folder):
            self.write(self.read(layer, name), layer, name, partition_by)

    def replace_partition(self, df: DataFrame, layer: str, name: str,
                          column: str, value: str) -> None:
        """Replace exactly one partition; an empty ``df`` empties it.

        Writing to the partition's own folder leaves every other partition
        untouched, and a rerun replaces instead of duplicating.
        """
        folder = self._partitioned(layer, name)
        if folder is None:
            self.write(df, layer, name, [column], gathered=True)     # one partition: nothing to bring together
            return
        df.drop(column).write.mode("overwrite").parquet(f"{folder}/{column}={value}", compression=COMPRESSION)

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: Sequence[str] = ()) -> None:
        folder = self._partitioned(layer, name) if partition_by else self.current(layer, name)
        if folder is None:
            self.write(df, layer, name, partition_by)
            return
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder, compression=COMPRESSION)

    def ensure(self, layer: str, name: str, schema: T.StructType,
               partition_by: Sequence[str] = ()) -> bool:
        """Create a typed empty table if missing; True when created."""
        self._planned[layer, name] = list(partition_by)
        if self.exists(layer, name):
            return False
        self.write(self.spark.createDataFrame([], schema), layer, name)
        return True

    # -- catalog ------------------------------------------------------------
    def register(self, tables: dict[str, Sequence[str]]) -> None:
        """Expose tables to SQL as ``<layer>.<name>`` in the session catalog.

        ``tables`` maps ``layer`` to table names.  Tables that this object
        replaces later stay registered; call it again to see what another run
        wrote, or to point the names at another store.
        """
        for layer, names in tables.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} "
                           f"LOCATION '{self.root}/{layer}'")
            for name in names:
                if self.exists(layer, name):
                    self._register_table(layer, name)
                    self._registered.add((layer, name))

    def _register_table(self, layer: str, name: str) -> None:
        table = f"{layer}.{name}"
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is a table of its own, not one of a lakehouse")
            self.spark.sql(f"DROP TABLE {table}")       # external: its files stay
        folder = self.current(layer, name)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                         for f in self.read(layer, name).schema.fields)
        parts = ", ".join(self.partition_columns(folder) or self._planned.get((layer, name), []))
        spec = f" PARTITIONED BY ({parts})" if parts else ""
        self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{spec} "
                       f"LOCATION '{folder}'")
        if parts:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
