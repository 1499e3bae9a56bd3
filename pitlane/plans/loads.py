"""Full refresh and batch-by-batch loads through bronze, silver and gold.

Bronze keeps every landing row with lineage, partitioned by ``batch_id``.
Silver keeps one current row per business key with audit stamps; gold holds
the dimensions and the session fact.

The incremental load of batch ``b``:

1. opens ``b`` in the ledger (once; a resumed batch keeps its row);
2. replaces bronze partition ``batch_id=b`` of every entity, so a rerun
   never duplicates rows;
3. cleans the batch's rows once, stores them and upserts them into silver: new
   keys are inserted, a stored key is replaced (every non-key column, NULLs
   included) only when ``b`` is not older than its stored batch;
4. carries the silver rows that now carry ``b`` into the dimensions and the fact,
   and recomputes every race whose own row or whose circuit changed, removing races
   that lost their circuit;
5. closes ``b`` only after gold is written.

Entities don't depend on each other, so each step handles them side by side.
A batch found still open was broken off, perhaps while partitions were being
swapped; its touched partitions are then rebuilt from bronze rather than merged.
Withdrawing a batch rebuilds them in the same way, without that batch's rows.

Results, sprints and the fact are partitioned by ``season`` and by
``key_bucket``, a hash of (driver, constructor, round) into a fixed number of
buckets, so the number of partitions stays fixed however many races the data
holds.  A batch appends its new keys and keeps late corrections beside the table,
so it writes about as much as it brings.  A withdrawal, or a batch that is
repaired, rewrites only the (season, bucket) partitions its keys fall in.  The bucket count is a parameter of a new lakehouse
(:data:`KEY_BUCKETS` by default) and kept in ``control.table_layout``.  Replaying a batch, or loading batches in
another order, leaves the same business rows as a full refresh over the
same landing rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.batches import validate_batch_id
from pitlane.operators.quality import cleaning_report, duplicate_keys, null_counts
from pitlane.operators.sets import null_safe_on
from pitlane.operators.upsert import KEY_HASH, add_audit_stamps, upsert_few, with_key_hash
from pitlane.plans import changes, gold, silver
from pitlane.plans.entities import ENTITIES, SILVER_COLUMNS, Entity
from pitlane.plans.ledger import Ledger, next_batch
from pitlane.sources.lakehouse import Lakehouse, parts_predicate

ALL_ENTITIES = ("circuits", "races", "constructors", "drivers", "race_results",
                "sprint_results")
AUDIT = ["created_timestamp", "updated_timestamp"]
GOLD = "gold"
BUCKET = "key_bucket"
# Columns hashed into the bucket: shared by silver results, sprints and the
# fact, so a silver change and its fact row land in the same partition.
BUCKET_COLUMNS = ("driver_id", "constructor_id", "round")
FACT_PARTITION = ["season", BUCKET]
#: Hash buckets per season unless a new lakehouse is given another number.  Set
#: it so that a season's results divided by it are a few hundred MB.
KEY_BUCKETS = 1


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add ``key_bucket`` = hash of the result key modulo ``buckets``."""
    hashed = F.xxhash64(*[F.col(c) for c in BUCKET_COLUMNS])
    return df.withColumn(BUCKET, F.pmod(hashed, F.lit(buckets)).cast("int"))


def result_partitions(touched: dict) -> dict[int, set]:
    """The partitions touched in results or sprints, as ``{season: buckets}``."""
    parts: dict[int, set] = {}
    for name in ("race_results", "sprint_results"):
        for season, buckets in (touched.get(name) or {}).items():
            parts.setdefault(season, set()).update(buckets)
    return parts


def side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` on every item, as Spark jobs that run at the same time."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(work, items))


class Pipeline:
    """Loads landing rows into one lakehouse.

    ``landing`` is a landing source (:class:`LandingTables` or
    :class:`LandingFiles`).  ``entities`` limits the load to some feeds;
    ``build_gold=False`` stops after silver.  ``track_standings`` keeps stored
    driver standings and what each batch changed in them
    (:mod:`pitlane.plans.changes`).
    """

    def __init__(self, spark: SparkSession, landing, lakehouse: Lakehouse,
                 entities: Iterable[str] = ALL_ENTITIES, build_gold: bool = True,
                 clock=None, report: bool = False, key_buckets: int | None = None,
                 track_standings: bool = False):
        self.spark = spark
        self.landing = landing
        self.lh = lakehouse
        self.entities = [ENTITIES[e] for e in entities]
        self.build_gold = build_gold
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
        self.ledger = Ledger(lakehouse, self.clock)
        self._names = {e.name for e in self.entities}
        self._lookup_written = False
        self.report = report
        self.track_standings = track_standings
        self._asked_buckets = key_buckets
        self._layout: int | None = None

    def _now(self):
        return F.lit(self.clock()).cast("timestamp")

    @property
    def key_buckets(self) -> int:
        """Hash buckets per season of the large tables, fixed for the life of a
        lakehouse: later runs read the number from ``control.table_layout``, so
        partitions never change meaning."""
        if self._layout is None:
            layout = self.lh.read_or_none("control", "table_layout")
            if layout is None:
                self._layout = self._asked_buckets or KEY_BUCKETS
                self.lh.write(self.spark.createDataFrame(
                    [("key_buckets", str(self._layout))],
                    "name string, value string"), "control", "table_layout")
            else:
                self._layout = int(layout.where("name = 'key_buckets'").first()["value"])
        if self._asked_buckets not in (None, self._layout):
            raise ValueError(f"this lakehouse uses {self._layout} key buckets, "
                             f"not {self._asked_buckets}")
        return self._layout

    # -- reads of stored tables ------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        return self.lh.read("bronze", name)

    def fact(self) -> DataFrame:
        """The stored session fact, business columns only."""
        if not self.lh.exists(GOLD, "fact_session_result"):
            from pitlane.plans.setup import table_schemas
            schema, _ = table_schemas(self.spark)[(GOLD, "fact_session_result")]
            self.lh.ensure(GOLD, "fact_session_result", schema)
        return self.lh.read(GOLD, "fact_session_result").select(*gold.FACT_COLUMNS)

    # -- full refresh ----------------------------------------------------------
    def full_refresh(self) -> DataFrame:
        """Rebuild every bronze, silver and gold table from all landing rows."""
        now = self._now()
        _ = self.key_buckets            # settled before the entities share it

        def refresh(e: Entity) -> None:
            rows, nulls = self.landing.read_with_lineage(e.name, now=now), None
            if self.report:             # the write itself counts them
                nulls = Observation()
                rows = rows.observe(nulls, *null_counts([*e.landing_columns, "batch_id"], e.required))
            self.lh.write(rows, "bronze", e.name, partition_by=["batch_id"], gathered=True)     # as they landed
            cleaned = add_audit_stamps(self._cleaned(e, self.bronze(e.name)), now)
            self.lh.write(cleaned, "silver", e.silver, partition_by=e.partition, gathered=True)
            if self.report:
                reported.append(self.quality_of(e, nulls.get, now))
        reported: list[DataFrame] = []
        side_by_side(refresh, self.entities)
        for rows in reported:
            self.lh.append(rows, "control", "quality_report")
        if self.build_gold:
            self._gold_full(now)
        if self.build_gold and {"race_results", "sprint_results"} <= self._names:
            return self.fact()
        return None

    def _gold_full(self, now) -> None:
        self._write_lookup()
        work = [self.write_dimensions]
        if {"race_results", "sprint_results"} <= self._names:
            work.append(lambda now: self.write_fact(None, now))
        side_by_side(lambda step: step(now), work)

    def _write_lookup(self) -> None:
        """The region lookup, written before the dimensions that read it."""
        self.lh.write(gold.nationality_region_lookup(self.landing.read("nationality_regions")),
                      GOLD, "ref_nationality_region")
        self._lookup_written = True

    def write_dimensions(self, now) -> None:
        """All dimensions anew from silver."""
        lookup = self.lh.read(GOLD, "ref_nationality_region")
        s = {e.name: self.lh.read("silver", e.silver) for e in self.entities}
        tables = {}
        if {"races", "circuits"} <= self._names:
            tables["dim_races"] = gold.dim_races(s["races"], s["circuits"])
        if "constructors" in s:
            tables["dim_constructors"] = gold.dim_constructors(s["constructors"], lookup)
        if "drivers" in s:
            tables["dim_drivers"] = gold.dim_drivers(s["drivers"], lookup)
        side_by_side(lambda name: self.lh.write(add_audit_stamps(tables[name], now), GOLD, name), tables)

    def write_fact(self, parts: dict | None, now, may_empty: bool = False) -> None:
        """The session fact from silver: the given partitions, or all of it.  Only
        a withdrawal may leave a partition without rows (``may_empty``)."""
        where = F.lit(True) if parts is None else parts_predicate(parts)
        stamps = AUDIT if parts is not None else []
        frames = [self.lh.read("silver", ENTITIES[name].silver).where(where)
                  .select(*SILVER_COLUMNS[name], *stamps) for name in ("race_results", "sprint_results")]
        fact = with_bucket(gold.fact_session_result(*frames), self.key_buckets)
        if parts is None or not self.lh.exists(GOLD, "fact_session_result"):
            fact = fact if stamps else add_audit_stamps(fact, now)
            self.lh.write(fact, GOLD, "fact_session_result", partition_by=FACT_PARTITION, gathered=True)
        else:       # silver is kept by the same partitions
            self.lh.overwrite_partitions(fact, GOLD, "fact_session_result", FACT_PARTITION,
                                         parts if may_empty else None, gathered=True)

    def quality_of(self, entity: Entity, nulls: dict[str, int], now) -> DataFrame:
        """NULL counts and duplicate keys before and after cleaning, as kept in
        ``control.quality_report`` (one set of rows per entity and run)."""
        landing = self.bronze(entity.name).select(*entity.landing_columns, "batch_id")
        stored = self.lh.read("silver", entity.silver)
        if entity.partition:
            landing = self._repeated(landing, entity.keys, f"{entity.name}_landed")
            stored = self._repeated(stored, entity.silver_keys, f"{entity.name}_stored")
        rep = cleaning_report(nulls, landing, stored, entity.keys, entity.required,
                              entity.silver_keys)
        return rep.select(F.lit(entity.name).alias("table_name"), "*",
                          now.alias("checked_at"))

    def _repeated(self, rows: DataFrame, keys: Iterable[str], name: str) -> DataFrame:
        """The rows whose key may occur more than once, told by its hash: few of a
        large table, so that its keys need not all be moved to be counted."""
        hashed = with_key_hash(rows, keys)
        self.lh.write(duplicate_keys(hashed, [KEY_HASH]).select(KEY_HASH), "staging", f"{name}_repeated")
        return hashed.join(self.lh.read("staging", f"{name}_repeated"), KEY_HASH, "left_semi").drop(KEY_HASH)

    def quality_report(self) -> DataFrame:
        return self.lh.read("control", "quality_report")

    # -- incremental -------------------------------------------------------------
    def pending(self) -> str | None:
        """The next batch folder to load, or None."""
        row = next_batch(self.landing.listing(), self.ledger.read()).first()
        return row["p_batch_id"] if row["has_batch"] == "true" else None

    def run_pending(self) -> list[str]:
        """Load pending batches one at a time until none is left."""
        loaded = []
        while (batch := self.pending()) is not None:
            self.load_batch(batch)
            loaded.append(batch)
        return loaded

    def resume(self, batch_id: str) -> list[str]:
        """Reload a batch left in progress, close it, then load the rest."""
        self.load_batch(batch_id)
        return [batch_id] + self.run_pending()

    def load_batch(self, batch_id: str, gate: Callable[[Pipeline, str], bool] | None = None) -> None:
        """Carry one batch through bronze, silver and gold, then close it.

        A ``gate`` judges the batch once it is in bronze; one that it turns down
        goes no further and is marked as held."""
        broken_off = not self.ledger.begin(batch_id) and self.ledger.is_open(batch_id)
        now = self._now()
        _ = self.key_buckets            # settled before the entities share it
        self.replace_bronze(batch_id, now)
        if gate is not None and not gate(self, batch_id):
            self.ledger.hold(batch_id)
            return

        def merge(e: Entity):
            rows = self.bronze(e.name).where(F.col("batch_id") == batch_id)
            return e.name, self.merge_silver(e, rows, now, rebuild=broken_off)
        touched = dict(side_by_side(merge, self.entities))
        if self.build_gold:
            self.merge_gold(batch_id, touched, now, rebuild=broken_off)
        self.ledger.complete(batch_id)

    def replace_bronze(self, batch_id: str, now=None) -> None:
        now = now if now is not None else self._now()
        side_by_side(lambda e: self.lh.replace_partition(
            self.landing.read_with_lineage(e.name, batch_id, now=now),
            "bronze", e.name, "batch_id", batch_id), self.entities)

    def _bucketed(self, entity: Entity, df: DataFrame) -> DataFrame:
        return with_bucket(df, self.key_buckets) if BUCKET in entity.partition else df

    def _cleaned(self, entity: Entity, rows: DataFrame) -> DataFrame:
        """Silver rows, gathered by the partitions they will be stored in."""
        return self._bucketed(entity, silver.clean(entity, rows, by_season=bool(entity.partition)))

    def merge_silver(self, entity: Entity, rows: DataFrame, now, rebuild: bool = False) -> dict | None:
        """Clean ``rows`` and upsert them into the entity's silver table.

        The cleaned rows are stored first, so that cleaning runs once (the first
        batch's are the silver table); the write
        counts them, and its folders name the touched partitions.  Returns those
        as ``{season: buckets}`` (``{}`` without rows; None for unpartitioned
        tables with rows).  With ``rebuild`` these partitions are made anew from
        bronze.
        """
        counted = Observation()
        cleaned = self._cleaned(entity, rows).observe(counted, F.count(F.lit(1)).alias("rows"))
        first = not self.lh.exists("silver", entity.silver)
        layer = "silver" if first else "staging"
        self.lh.write(add_audit_stamps(cleaned, now) if first else cleaned, layer, entity.silver,
                      partition_by=entity.partition, gathered=True)
        parts = self.lh.partitions(layer, entity.silver) if entity.partition else None
        if not counted.get["rows"]:
            return {}
        if first:
            return parts
        src = self.lh.read("staging", entity.silver)
        if rebuild and entity.partition:
            self.rebuild_silver(entity, parts, self.bronze(entity.name), now)
            return parts
        if entity.partition:
            self.lh.merge(src, "silver", entity.silver, entity.silver_keys, entity.partition,
                          version="batch_id", now=now)
        else:
            self.lh.write(upsert_few(self.lh.read("silver", entity.silver), src, entity.silver_keys,
                                     version="batch_id", now=now), "silver", entity.silver)
        return parts

    def rebuild_silver(self, entity: Entity, parts: dict | None, retained: DataFrame, now,
                       reached: DataFrame | None = None) -> None:
        """Make partitions of a silver table (or, without ``parts``, the table)
        anew from bronze rows.  Keys keep their time of creation where it is
        still stored, and else take the time their row was ingested.

        With ``reached``, bronze rows, only their keys are made anew.  Keys are told
        apart by a hash, so that the other rows need not move; a key that shares it
        by chance is made anew as well."""
        if parts is not None:
            retained = retained.where(F.col("season").isin(sorted(parts)))
        old = self.lh.read("silver", entity.silver)
        if parts is not None:
            old = old.where(parts_predicate(parts))
        keys, kept = entity.silver_keys, None
        if reached is not None:
            reached = reached.select(F.xxhash64(*entity.keys).alias(KEY_HASH))
            retained = (retained.withColumn(KEY_HASH, F.xxhash64(*entity.keys))
                                .join(reached, KEY_HASH, "left_semi").drop(KEY_HASH))
            hashed = old.withColumn(KEY_HASH, F.xxhash64(*keys))
            kept = hashed.join(reached, KEY_HASH, "left_anti").drop(KEY_HASH)
            old = hashed.join(reached, KEY_HASH, "left_semi")
        fresh = self._cleaned(entity, retained)
        if parts is not None:
            fresh = fresh.where(parts_predicate(parts))
        old = old.select(*[F.col(k).alias(f"old_{k}") for k in keys], "created_timestamp")
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"old_{k}"))
        rebuilt = fresh.join(old, same, "left").select(
            *fresh.columns, F.coalesce("created_timestamp", "ingestion_timestamp").alias("created_timestamp"),
            now.alias("updated_timestamp"))
        if parts is not None:
            rebuilt = rebuilt.hint("rebalance", *[F.col(c) for c in entity.partition])
        if kept is not None:
            rebuilt = kept.unionByName(rebuilt)
        if parts is None:
            self.lh.write(rebuilt, "silver", entity.silver)
        else:
            self.lh.overwrite_partitions(rebuilt, "silver", entity.silver, entity.partition, parts, gathered=True)

    def merge_fact(self, batch_id: str, now) -> None:
        """Carry the results and sprints that now carry the batch into the fact."""
        frames = [self.lh.read("silver", ENTITIES[name].silver).where(F.col("batch_id") == batch_id)
                  .select(*SILVER_COLUMNS[name], *AUDIT) for name in ("race_results", "sprint_results")]
        self.lh.merge(with_bucket(gold.fact_session_result(*frames), self.key_buckets),
                      GOLD, "fact_session_result", gold.FACT_KEYS, FACT_PARTITION, now=now)

    def merge_gold(self, batch_id: str, touched: dict, now, rebuild: bool = False) -> None:
        if not self._lookup_written:
            self._write_lookup()        # once per run
        lookup = self.lh.read(GOLD, "ref_nationality_region")
        changed = {e.name: self.lh.read("silver", e.silver)
                   .where(F.col("batch_id") == batch_id) for e in self.entities
                   if not e.partition and touched.get(e.name) != {}}
        work = []
        if {"races", "circuits"} <= self._names and (
                "races" in changed or "circuits" in changed):
            none = {n: self.lh.read("silver", n).limit(0) for n in ("races", "circuits")}
            work.append(lambda: self._merge_dim_races(
                changed.get("races", none["races"]), changed.get("circuits", none["circuits"]), now))
        if "constructors" in changed:
            work.append(lambda: self._upsert_gold(
                gold.dim_constructors(changed["constructors"], lookup), "dim_constructors",
                ["constructor_id"], now))
        if "drivers" in changed:
            work.append(lambda: self._upsert_gold(
                gold.dim_drivers(changed["drivers"], lookup), "dim_drivers", ["driver_id"], now))
        parts = result_partitions(touched)
        if {"race_results", "sprint_results"} <= self._names and parts:
            if rebuild or not self.lh.exists(GOLD, "fact_session_result"):
                work.append(lambda: self.write_fact(parts, now))
            else:
                work.append(lambda: self.merge_fact(batch_id, now))
        side_by_side(lambda step: step(), work)
        if self.track_standings:
            changes.update(self.lh, batch_id, parts)

    # -- withdrawal --------------------------------------------------------------
    def withdraw_batch(self, batch_id: str) -> None:
        """Take a batch back out of every layer, as if it had never arrived.

        What the batch may have changed is rebuilt from the other batches' bronze
        rows; later batches stay.  Its own bronze rows go once silver and gold are
        right, so a withdrawal that breaks off can be repeated, and then the batch
        is pending again.
        """
        batch_id = validate_batch_id(batch_id)
        now = self._now()

        def rebuild(e: Entity):
            bronze = self.bronze(e.name)
            bad = bronze.where(F.col("batch_id") == batch_id)
            if not e.partition:
                if bad.isEmpty():
                    return e.name, {}
                self.rebuild_silver(e, None, bronze.where(F.col("batch_id") != batch_id), now, bad)
                return e.name, None
            # One row for each season and bucket the batch reaches: a bounded list.
            keyed = self._bucketed(e, bad.where(F.col("season").isNotNull()).withColumnsRenamed(e.renames))
            parts: dict[int, set] = {}
            for season, bucket in keyed.select("season", BUCKET).distinct().collect():
                parts.setdefault(season, set()).add(bucket)
            if parts:
                self.rebuild_silver(e, parts, bronze.where(F.col("batch_id") != batch_id), now, bad)
            return e.name, parts
        touched = dict(side_by_side(rebuild, self.entities))
        parts = result_partitions(touched)
        if self.build_gold:
            if any(found is None for found in touched.values()):
                self.write_dimensions(now)
            if parts:
                self.write_fact(parts, now, may_empty=True)
            if self.track_standings:
                changes.update(self.lh, batch_id, parts, withdrawn=True)
        side_by_side(lambda e: self.lh.replace_partition(
            self.bronze(e.name).limit(0), "bronze", e.name, "batch_id", batch_id), self.entities)
        self.ledger.withdraw(batch_id)

    def _upsert_gold(self, src: DataFrame, name: str, keys: list[str], now) -> None:
        target = self.lh.read_or_none(GOLD, name)
        merged = add_audit_stamps(src, now) if target is None else upsert_few(target, src, keys, now=now)
        self.lh.write(merged, GOLD, name)

    def _merge_dim_races(self, races_changed: DataFrame, circuits_changed: DataFrame,
                         now) -> None:
        """Recompute races whose own row or circuit changed in this batch."""
        races = self.lh.read("silver", "races")
        circuits = self.lh.read("silver", "circuits")
        by_circuit = races.join(circuits_changed.select("circuit_id"), "circuit_id",
                                "left_semi")
        keys = (races_changed.select("season", "round")
                .unionByName(by_circuit.select("season", "round")).distinct())
        affected = races.join(keys, null_safe_on(races, keys, ["season", "round"]),
                              "left_semi")
        fresh = add_audit_stamps(gold.dim_races(affected, circuits), now)
        target = self.lh.read_or_none(GOLD, "dim_races")
        if target is None:
            self.lh.write(fresh, GOLD, "dim_races")
            return
        kept = target.join(keys, null_safe_on(target, keys, ["season", "round"]),
                           "left_anti")
        old = target.select("season", "round", "created_timestamp")
        carried = (fresh.drop("created_timestamp")
                        .join(old, null_safe_on(fresh, old, ["season", "round"]), "left")
                        .select(fresh["season"], fresh["round"],
                                *[fresh[c] for c in fresh.columns
                                  if c not in ("season", "round", "created_timestamp",
                                               "updated_timestamp")],
                                F.coalesce(old["created_timestamp"],
                                           fresh["updated_timestamp"])
                                 .alias("created_timestamp"),
                                fresh["updated_timestamp"]))
        self.lh.write(kept.unionByName(carried), GOLD, "dim_races")

    # -- restore -------------------------------------------------------------------
    def restore_to_batch(self, entity_name: str, batch_id: str) -> DataFrame:
        """Reset one silver table to its state right after ``batch_id``.

        Rebuilt from retained bronze rows of batches up to ``batch_id``; the
        fact rows of that entity's session type are rebuilt from it.
        """
        e = ENTITIES[entity_name]
        now = self._now()
        retained = self.bronze(e.name).where(F.col("batch_id") <= batch_id)
        restored = add_audit_stamps(self._cleaned(e, retained), now)
        self.lh.write(restored, "silver", e.silver, partition_by=e.partition, gathered=True)
        if self.build_gold and e.name in ("race_results", "sprint_results") \
                and self.lh.exists(GOLD, "fact_session_result"):
            kind = gold.RACE if e.name == "race_results" else gold.SPRINT
            fact = self.lh.read(GOLD, "fact_session_result")
            others = fact.where(F.col("session_type") != kind)
            rebuilt = with_bucket(add_audit_stamps(gold.outcome_flags(gold.session_rows(
                self.lh.read("silver", e.silver).select(*SILVER_COLUMNS[e.name]),
                kind)).select(*gold.FACT_COLUMNS), now), self.key_buckets)
            self.lh.write(others.unionByName(rebuilt), GOLD, "fact_session_result",
                          partition_by=FACT_PARTITION, gathered=True)    # both are stored by season
        return self.lh.read("silver", e.silver)
