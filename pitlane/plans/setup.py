"""Environment setup: layers, control tables and typed empty tables.

Creates whatever is missing and never touches existing data (the ledger is
not wiped: emptying it is a separate, explicit request).  Table schemas are
derived by running the layer transforms over empty landing frames, so they
cannot drift from what the loads write.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.upsert import add_audit_stamps
from pitlane.plans import gold, silver
from pitlane.plans.entities import ENTITIES
from pitlane.plans.loads import BUCKET, FACT_PARTITION, with_bucket
from pitlane.sources import schemas
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import with_lineage


def _empty_landing(spark, name: str):
    schema = schemas.with_batch(ENTITIES[name].schema)
    return spark.createDataFrame([], schema)


def table_schemas(spark) -> dict[tuple[str, str], tuple[T.StructType, list[str]]]:
    """Schema and partition columns of every stored table."""
    out = {}
    stamp = F.lit(None).cast("timestamp")
    for name, e in ENTITIES.items():
        landing = _empty_landing(spark, name)
        bronze = landing.withColumns({"ingestion_timestamp": stamp,
                                      "data_source": F.lit(None).cast("string")})
        out[("bronze", name)] = (bronze.schema, ["batch_id"])
        cleaned = add_audit_stamps(silver.clean(e, bronze), stamp)
        if BUCKET in e.partition:
            cleaned = with_bucket(cleaned, 1)
        out[("silver", e.silver)] = (cleaned.schema, list(e.partition))
    regions = spark.createDataFrame([], schemas.NATIONALITY_REGIONS)
    lookup = gold.nationality_region_lookup(regions)
    out[("gold", "ref_nationality_region")] = (lookup.schema, [])
    s = {n: silver.clean(n, _empty_landing(spark, n)) for n in ENTITIES}
    for name, df in (("dim_races", gold.dim_races(s["races"], s["circuits"])),
                     ("dim_constructors", gold.dim_constructors(s["constructors"], lookup)),
                     ("dim_drivers", gold.dim_drivers(s["drivers"], lookup))):
        out[("gold", name)] = (add_audit_stamps(df, stamp).schema, [])
    fact = gold.fact_session_result(s["race_results"], s["sprint_results"])
    out[("gold", "fact_session_result")] = (
        with_bucket(add_audit_stamps(fact, stamp), 1).schema, FACT_PARTITION)
    out[("control", "batch_control")] = (schemas.BATCH_CONTROL, [])
    out[("control", "batch_events")] = (schemas.BATCH_EVENTS, [])
    return out


def ensure_environment(lh: Lakehouse, register: bool = True) -> dict:
    """Create missing tables; returns ``{(layer, name): created}``."""
    created = {}
    for (layer, name), (schema, parts) in table_schemas(lh.spark).items():
        created[(layer, name)] = lh.ensure(layer, name, schema, parts)
    if register:
        by_layer: dict[str, list[str]] = {}
        for layer, name in created:
            by_layer.setdefault(layer, []).append(name)
        lh.register(by_layer)
    return created


__all__ = ["ensure_environment", "table_schemas", "with_lineage"]
