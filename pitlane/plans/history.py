"""Earlier states: standings at a moment, and the versions of dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.dedup import keep_first, tie_break_order
from pitlane.plans import silver, standings
from pitlane.plans.entities import ENTITIES
from pitlane.plans.ledger import COMPLETED


def batches_completed_by(ledger: DataFrame, moment: str) -> DataFrame:
    """Ids of the batches with a row completed at or before ``moment``, a time in
    UTC, whatever the ledger's other rows say."""
    when = F.to_timestamp(F.lit(f"{moment}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return (ledger.where((F.col("status") == COMPLETED) & (F.col("updated_timestamp") <= when))
                  .select("batch_id").distinct())


class LandingAsOf:
    """A landing source that holds only batches completed by a moment.

    The region lookup is no batch's and is read whole.
    """

    def __init__(self, landing, ledger: DataFrame, moment: str):
        self.landing = landing
        self.loaded = batches_completed_by(ledger, moment)

    def read(self, name: str, batch_id: str | None = None) -> DataFrame:
        rows = self.landing.read(name, batch_id)
        return rows.join(self.loaded, "batch_id", "left_semi") if "batch_id" in rows.columns else rows


def standings_of(model) -> DataFrame:
    """Driver and constructor standings of a model in one table."""
    return standings.both_standings(model.fact, model.dim_drivers, model.dim_constructors)


def entity_versions(kind: str, rows: DataFrame) -> DataFrame:
    """The versions of drivers or constructors: ``kind``, ``id``, ``name``,
    ``nationality``, ``valid_from`` and ``valid_to`` (batches) and ``is_current``.

    An entity has one state in each batch that brings it: of several rows the
    first in ascending order of the other columns, NULLs last.  A version begins
    where name or nationality, once cleaned, differ from the state before.  Rows
    without id form one entity.  A window sees a row per entity and batch.
    """
    entity = ENTITIES[f"{kind}s"]
    keys = [*entity.keys, "batch_id"]
    states = silver.to_business_columns(entity, keep_first(
        rows, keys, tie_break_order(rows.select(*entity.landing_columns), keys)))
    states = states.select(F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_name").alias("name"),
                           "nationality", "batch_id")
    life = Window.partitionBy("id").orderBy("batch_id")
    what = F.struct("name", "nationality")
    begins = states.withColumn("before", F.lag(what).over(life)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(what))
    following = F.lead("batch_id").over(life)
    return begins.select(F.lit(kind).alias("kind"), "id", "name", "nationality",
                         F.col("batch_id").alias("valid_from"), following.alias("valid_to"),
                         following.isNull().alias("is_current"))


def dimension_history(landing, lookup: DataFrame) -> DataFrame:
    """Versions of all drivers and constructors, each with the region of its
    nationality."""
    versions = entity_versions("driver", landing.read("drivers")).unionByName(
        entity_versions("constructor", landing.read("constructors")))
    return versions.join(lookup, "nationality", "left").select(
        "kind", "id", "name", "nationality", "region", "valid_from", "valid_to", "is_current")
