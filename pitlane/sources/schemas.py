"""Declared schemas of the landing feeds and control tables.

Every landing field is nullable, as the feeds declare them.  Column order
matters for CSV, which binds columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, F, DT, TS = (T.StringType(), T.IntegerType(), T.DoubleType(),
                      T.FloatType(), T.DateType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CIRCUITS = _struct(("circuitId", S), ("url", S), ("circuitName", S),
                   ("lat", D), ("long", D), ("locality", S), ("country", S))

RACES = _struct(("season", I), ("round", I), ("url", S), ("raceName", S),
                ("date", DT), ("circuitId", S))

# Constructors are declared as a DDL string, the other JSON feeds as structs.
CONSTRUCTORS_DDL = ("constructorId STRING, name STRING, nationality STRING, "
                    "url STRING")
CONSTRUCTORS = _struct(("constructorId", S), ("name", S), ("nationality", S),
                       ("url", S))

NAME = _struct(("givenName", S), ("familyName", S))
DRIVERS = _struct(("driverId", S), ("name", NAME), ("dateOfBirth", DT),
                  ("nationality", S), ("url", S))

RESULTS = _struct(("constructorId", S), ("date", DT), ("driverId", S),
                  ("grid", I), ("laps", I), ("number", I), ("points", F),
                  ("position", I), ("positionText", S), ("raceName", S),
                  ("round", I), ("season", I), ("status", S), ("url", S))
SPRINTS = RESULTS

NATIONALITY_REGIONS = _struct(("nationality", S), ("region", S))

LANDING_FILES = _struct(("path", S), ("size_bytes", T.LongType()),
                        ("modified_at", TS))

BATCH_CONTROL = _struct(("batch_id", S), ("status", S),
                        ("created_timestamp", TS), ("updated_timestamp", TS))

BATCH_EVENTS = _struct(("batch_id", I), ("batch_timestamp", TS))

LINEAGE = _struct(("ingestion_timestamp", TS), ("data_source", S))


def with_batch(schema: T.StructType) -> T.StructType:
    """The landing schema plus the ``batch_id`` of its landing folder."""
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", S, True)])
