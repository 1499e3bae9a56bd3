"""pitlane: a PySpark lakehouse for motor-racing results.

Raw landing feeds (circuits, races, constructors, drivers, race and sprint
results) are loaded into bronze tables with lineage, cleaned into one current
row per business key in silver, modelled as a star schema in gold, and served
as season standings and career analytics.  Tables can be rebuilt in full or
batch by batch with a ledger, repeatable partition replacement and
version-guarded upserts.  Everything runs as Spark DataFrame / SQL /
Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
