"""Keep silver results and driver standings current from result streams.

Micro-batches may split one landing batch arbitrarily, so a plain
``batch_id >=`` guard is not enough to pick the same survivor as a one-shot
cleaning.  The stream therefore keeps, per entity, the current landing row of
each key (``current_<entity>``, partitioned by season) and merges every
micro-batch by re-ranking stored and incoming rows under the silver order:
newest batch, then (sprints) latest date, then the tie-break.  The result is
the same for any split and for a repeated micro-batch; silver is a projection
of it.

Standings are refreshed only for the seasons a micro-batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.dedup import keep_first
from pitlane.operators.upsert import CREATED, UPDATED, add_audit_stamps, upsert_ranked
from pitlane.plans import gold, silver
from pitlane.plans.entities import ENTITIES, Entity
from pitlane.plans.standings import driver_standings
from pitlane.sources.lakehouse import Lakehouse

STATE = "silver"
RACE = ["season", "round"]
RESULT_WITH_RACE = ["season", "round", "driver_id", "constructor_id", "position", "points", "status",
                    "race_name", "race_date", "circuit_id"]


def _state_name(entity: Entity) -> str:
    return f"current_{entity.silver}"


def merge_current(store: Lakehouse, entity: Entity, rows: DataFrame) -> list[int]:
    """Merge landing rows into the entity's current-row state.

    Returns the seasons touched (a bounded list, one entry per season).
    """
    rows = rows.where(F.col("season").isNotNull() & F.col("round").isNotNull())
    columns = [*silver.deciding_columns(entity), "batch_id"]
    rows = rows.select(*columns)
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())
    if not seasons:
        return []
    name = _state_name(entity)
    target = store.read_or_none(STATE, name)
    order = silver.silver_order(entity, rows)
    if target is None:
        first = add_audit_stamps(keep_first(rows.repartitionByRange(*RACE), entity.keys, order))
        store.write(first, STATE, name, partition_by=["season"], gathered=True)
        return seasons
    slice_ = target.where(F.col("season").isin(seasons)).select(*columns, CREATED, UPDATED)
    merged = upsert_ranked(slice_, rows, entity.keys, order, gather=RACE)
    store.overwrite_partitions(merged, STATE, name, ["season"], gathered=True)
    return seasons


def current_silver(store: Lakehouse, entity: Entity) -> DataFrame:
    """Silver rows (business columns) derived from the current-row state."""
    state = store.read(STATE, _state_name(entity))
    return silver.to_business_columns(entity, state)


def stream_results_to_silver(spark: SparkSession, results: DataFrame,
                             store: Lakehouse, checkpoint: str) -> DataFrame:
    """Run a result stream into silver; returns the silver results."""
    entity = ENTITIES["race_results"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_current(store, entity, batch)

    _run(results, handle, checkpoint)
    return current_silver(store, entity)


def stream_standings(spark: SparkSession, results: DataFrame, sprints: DataFrame,
                     drivers: DataFrame, store: Lakehouse,
                     checkpoint: str) -> DataFrame:
    """Keep driver standings current while results and sprints stream in.

    ``drivers`` is the driver dimension, read whole.  Each micro-batch
    merges its rows into the current-row state and recomputes the standings
    of the seasons it touched, replacing those season partitions.
    """
    tagged = (results.withColumn("_kind", F.lit(gold.RACE))
                     .unionByName(sprints.withColumn("_kind", F.lit(gold.SPRINT))))
    res, spr = ENTITIES["race_results"], ENTITIES["sprint_results"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        touched = set(merge_current(store, res, batch.where(F.col("_kind") == gold.RACE)))
        touched |= set(merge_current(store, spr, batch.where(F.col("_kind") == gold.SPRINT)))
        if not touched:
            return
        seasons = sorted(touched)
        parts = []
        for entity, kind in ((res, gold.RACE), (spr, gold.SPRINT)):
            if store.exists(STATE, _state_name(entity)):
                rows = current_silver(store, entity).where(F.col("season").isin(seasons))
                parts.append(gold.session_rows(rows, kind))
        fact = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        table = driver_standings(fact, drivers)
        store.overwrite_partitions(table, "gold", "driver_standings", ["season"])

    _run(tagged, handle, checkpoint)
    cols = ["season", "driver_id", "driver_name", "nationality", "standing",
            "race_starts", "total_points", "number_of_wins", "number_of_podiums"]
    return store.read("gold", "driver_standings").select(*cols)


def with_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Results next to the row of their race, those of a season close together.

    Both are brought together by race once, in the order in which the result is
    stored; a join would leave seasons scattered, to be moved again.
    """
    of_race = ["race_name", "race_date", "circuit_id"]
    result = F.struct(*[c for c in RESULT_WITH_RACE if c not in RACE + of_race])
    both = results.select(*RACE, result.alias("result")).unionByName(
        races.select(*RACE, F.struct(*of_race).alias("race")), allowMissingColumns=True)
    known = F.first("race", ignorenulls=True).over(Window.partitionBy(*RACE))
    return (both.repartitionByRange(*RACE).withColumn("race", known).where("result is not null and race is not null")
                .select(*RACE, "result.*", "race.*").select(*RESULT_WITH_RACE))


def stream_results_with_race(spark: SparkSession, results: DataFrame, races: DataFrame,
                             store: Lakehouse, checkpoint: str) -> DataFrame:
    """Publish each result with its race as soon as both have arrived.

    Both feeds run as one stream.  The current row of every result and race is
    kept, so a result waits for its race however long it takes, over restarts too,
    and corrections on either side replace what was published.  A micro-batch
    publishes only the seasons it touches.
    """
    feeds = {name: ENTITIES[name] for name in ("race_results", "races")}
    tagged = [frame.select(F.lit(name).alias("_feed"), F.struct("*").alias(name))
              for name, frame in zip(feeds, (results, races))]
    both = tagged[0].unionByName(tagged[1], allowMissingColumns=True)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        touched: set[int] = set()
        for name, entity in feeds.items():
            touched |= set(merge_current(store, entity, batch.where(F.col("_feed") == name).select(f"{name}.*")))
        if touched and all(store.exists(STATE, _state_name(e)) for e in feeds.values()):
            mine = F.col("season").isin(sorted(touched))
            joined = with_race(current_silver(store, feeds["race_results"]).where(mine),
                               current_silver(store, feeds["races"]).where(mine))
            store.overwrite_partitions(joined, "gold", "results_with_race", ["season"], gathered=True)

    _run(both, handle, checkpoint)
    return store.read("gold", "results_with_race").select(*RESULT_WITH_RACE)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
