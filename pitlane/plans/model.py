"""The star model, computed from landing rows or read from a lakehouse.

``StarModel`` derives every silver and gold frame lazily from a landing
source (tables or files).  Analytics build on it; the loads in
:mod:`pitlane.plans.loads` store the same frames as tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.flags import outcome_flags
from pitlane.plans import gold, silver
from pitlane.plans.entities import ENTITIES, SILVER_COLUMNS
from pitlane.sources.lakehouse import Lakehouse


class StarModel:
    """Silver and gold frames over one landing source.

    With ``by_race``, results come in the order of the calendar, each race's rows
    together, so that work within a race needs no further move.
    """

    def __init__(self, landing, by_race: bool = False):
        self.landing = landing
        self.by_race = by_race

    def landing_rows(self, name: str) -> DataFrame:
        return self.landing.read(name)

    @cached_property
    def circuits(self) -> DataFrame:
        return silver.silver_circuits(self.landing.read("circuits"))

    @cached_property
    def races(self) -> DataFrame:
        return silver.silver_races(self.landing.read("races"))

    @cached_property
    def constructors(self) -> DataFrame:
        return silver.silver_constructors(self.landing.read("constructors"))

    @cached_property
    def drivers(self) -> DataFrame:
        return silver.silver_drivers(self.landing.read("drivers"))

    @cached_property
    def results(self) -> DataFrame:
        return silver.clean("race_results", self.landing.read("race_results"), by_season=self.by_race)

    @cached_property
    def sprints(self) -> DataFrame:
        return silver.silver_sprints(self.landing.read("sprint_results"))

    @cached_property
    def lookup(self) -> DataFrame:
        return gold.nationality_region_lookup(self.landing.read("nationality_regions"))

    @cached_property
    def dim_races(self) -> DataFrame:
        return gold.dim_races(self.races, self.circuits)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return gold.dim_drivers(self.drivers, self.lookup)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return gold.dim_constructors(self.constructors, self.lookup)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_session_result(self.results, self.sprints)

    @cached_property
    def race_fact(self) -> DataFrame:
        """RACE rows only, straight from silver results (no sprint scan)."""
        return outcome_flags(gold.session_rows(self.results, gold.RACE))


class StoredModel:
    """The same frames as a load left them in a lakehouse; nothing is cleaned again."""

    SILVER = {"circuits": "circuits", "races": "races", "constructors": "constructors",
              "drivers": "drivers", "results": "race_results", "sprints": "sprint_results"}

    def __init__(self, lakehouse: Lakehouse):
        self.lakehouse = lakehouse

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.SILVER:
            entity = ENTITIES[self.SILVER[name]]
            return self.lakehouse.read("silver", entity.silver).select(*SILVER_COLUMNS[entity.name])
        if name.startswith("dim_"):
            table = self.lakehouse.read("gold", name)
            return table.drop("created_timestamp", "updated_timestamp")
        raise AttributeError(name)

    @property
    def lookup(self) -> DataFrame:
        return self.lakehouse.read("gold", "ref_nationality_region")

    @property
    def fact(self) -> DataFrame:
        return self.lakehouse.read("gold", "fact_session_result").select(*gold.FACT_COLUMNS)

    @property
    def race_fact(self) -> DataFrame:
        """RACE rows only."""
        return self.fact.where(F.col("session_type") == gold.RACE)
