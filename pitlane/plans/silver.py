"""Silver: one current, cleaned row per business key.

Per entity: drop rows missing a required key, keep per key (NULL matching
NULL) the row of the greatest ``batch_id`` (sprints: then the latest date),
remaining ties going to the first row in ascending order of the other landing
columns (NULLs last); rename to business names, drop ``url``, flatten the
driver name and title-case the text columns the entity lists.

The same function cleans a whole history (full refresh) or one batch
(incremental load); with a version-guarded upsert both give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.text import full_name, title_case
from pitlane.operators.dedup import keep_first, tie_break_order
from pitlane.operators.quality import require_keys
from pitlane.plans.entities import ENTITIES, SILVER_COLUMNS, Entity

LINEAGE_COLUMNS = ("ingestion_timestamp", "data_source")


def deciding_columns(entity: Entity) -> list[str]:
    """Landing columns that silver needs or that choose the survivor of a key.

    Columns that silver drops are left out where they would decide last: the rows
    they tell apart are equal in silver, and so they need not be moved.
    """
    deciding = entity.landing_columns
    while deciding[-1] in entity.dropped:
        deciding.pop()
    return deciding


def silver_order(entity: Entity, df: DataFrame) -> list:
    """Survivor order: newest batch, entity preferences, then tie-break."""
    order = [F.col("batch_id").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in entity.prefer_late]
    landing = df.select(*deciding_columns(entity))
    order += tie_break_order(landing, list(entity.keys) + list(entity.prefer_late))
    return order


def to_business_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Rename, drop, flatten and title-case a deduplicated landing frame."""
    if entity.name == "drivers":
        df = df.withColumn("driver_name", full_name("name")).drop("name")
    df = df.drop(*entity.dropped).withColumnsRenamed(entity.renames)
    df = df.withColumns({c: title_case(c) for c in entity.title_cased})
    extra = [c for c in LINEAGE_COLUMNS if c in df.columns]
    return df.select(*SILVER_COLUMNS[entity.name], *extra)


def clean(entity: Entity | str, landing: DataFrame, by_season: bool = False) -> DataFrame:
    """Landing rows (any number of batches) → silver rows of the entity.

    ``by_season`` suits results that are stored by season: whole races are brought
    together, so that a task ends up with few seasons and the rows can be written
    where they are instead of being moved again.
    """
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    df = require_keys(landing, entity.required)
    order = silver_order(entity, df)
    if by_season:
        df = df.repartitionByRange("season", "round")
    df = keep_first(df, entity.keys, order)
    return to_business_columns(entity, df)


def silver_circuits(circuits: DataFrame) -> DataFrame:
    return clean("circuits", circuits)


def silver_races(races: DataFrame) -> DataFrame:
    return clean("races", races)


def silver_constructors(constructors: DataFrame) -> DataFrame:
    return clean("constructors", constructors)


def silver_drivers(drivers: DataFrame) -> DataFrame:
    return clean("drivers", drivers)


def silver_results(results: DataFrame) -> DataFrame:
    return clean("race_results", results)


def silver_sprints(sprints: DataFrame) -> DataFrame:
    return clean("sprint_results", sprints)
