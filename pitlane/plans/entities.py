"""The six landing entities, described once as data.

Both the full refresh and the batch-by-batch load read these descriptions,
so they share one set of transforms and differ only in how they store rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from pitlane.sources import schemas


@dataclass(frozen=True)
class Entity:
    """How one landing feed is read, cleaned and keyed.

    name        landing table / feed name (``race_results``)
    silver      silver table name (``results``)
    schema      declared landing schema (without ``batch_id``)
    fmt         landing file format: ``csv``, ``jsonl`` or ``json_multiline``
    files       file pattern below a batch folder
    keys        landing columns forming the business key (NULL matches NULL)
    required    landing columns that must be non-NULL to reach silver
    renames     landing name -> silver name
    title_cased silver columns passed through ``title_case``
    prefer_late columns preferred descending after ``batch_id`` on key ties
    partition   silver partition columns (large tables: season and a hash
                bucket of the result key, see :mod:`pitlane.plans.loads`)
    """

    name: str
    silver: str
    schema: T.StructType
    fmt: str
    files: str
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)
    title_cased: tuple[str, ...] = ()
    prefer_late: tuple[str, ...] = ()
    partition: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ("url",)

    @property
    def landing_columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def silver_keys(self) -> list[str]:
        return [self.renames.get(k, k) for k in self.keys]


_RESULT_RENAMES = {"constructorId": "constructor_id", "driverId": "driver_id",
                   "raceName": "race_name", "positionText": "position_text"}
_RESULT_KEYS = ("driverId", "constructorId", "season", "round")

CIRCUITS = Entity(
    "circuits", "circuits", schemas.CIRCUITS, "csv", "{circuits*.csv,circuits/*.csv}",
    keys=("circuitId",), required=("circuitId",),
    renames={"circuitId": "circuit_id", "circuitName": "circuit_name",
             "lat": "latitude", "long": "longitude"},
    title_cased=("circuit_name", "locality"))

RACES = Entity(
    "races", "races", schemas.RACES, "csv", "{races*.csv,races/*.csv}",
    keys=("season", "round"),
    renames={"raceName": "race_name", "date": "race_date",
             "circuitId": "circuit_id"},
    title_cased=("race_name",))

CONSTRUCTORS = Entity(
    "constructors", "constructors", schemas.CONSTRUCTORS, "jsonl",
    "{constructors*.json,constructors/*.json}", keys=("constructorId",),
    renames={"constructorId": "constructor_id", "name": "constructor_name"},
    title_cased=("nationality",))

DRIVERS = Entity(
    "drivers", "drivers", schemas.DRIVERS, "jsonl",
    "{drivers*.json,drivers/*.json}",
    keys=("driverId",),
    renames={"driverId": "driver_id", "dateOfBirth": "date_of_birth"},
    title_cased=("driver_name", "nationality"))

RESULTS = Entity(
    "race_results", "results", schemas.RESULTS, "jsonl", "results/*",
    keys=_RESULT_KEYS, required=("season", "round"), renames=_RESULT_RENAMES,
    title_cased=("race_name",), partition=("season", "key_bucket"))

SPRINTS = Entity(
    "sprint_results", "sprints", schemas.SPRINTS, "json_multiline",
    "sprints/*", keys=_RESULT_KEYS, required=("season", "round"),
    renames=_RESULT_RENAMES, title_cased=("race_name",),
    prefer_late=("date",), partition=("season", "key_bucket"))

ENTITIES: dict[str, Entity] = {e.name: e for e in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)}

# Silver column order of each entity, as stored and returned.
SILVER_COLUMNS: dict[str, list[str]] = {
    "circuits": ["circuit_id", "circuit_name", "latitude", "longitude",
                 "locality", "country", "batch_id"],
    "races": ["season", "round", "race_name", "race_date", "circuit_id",
              "batch_id"],
    "constructors": ["constructor_id", "constructor_name", "nationality",
                     "batch_id"],
    "drivers": ["driver_id", "driver_name", "date_of_birth", "nationality",
                "batch_id"],
    "race_results": ["constructor_id", "date", "driver_id", "grid", "laps",
                     "number", "points", "position", "position_text",
                     "race_name", "round", "season", "status", "batch_id"],
}
SILVER_COLUMNS["sprint_results"] = SILVER_COLUMNS["race_results"]
