"""All-against-all comparison inside groups of any size, in bounded tasks.

Rows of a group are dealt into tiles; every pair of tiles is one unit of work
that holds the rows of two tiles at most.  Comparison functions see a unit as
a table and return what they found in summed form, never a list of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.stored import spread


def tile_pairs(rows: DataFrame, group: str, key: str, least: int = 128,
               most: int = 2048, across: int = 12) -> DataFrame:
    """Copies of ``rows`` labelled by ``unit`` and ``side``.

    A group has about ``across`` tiles (each row then goes to that many
    units), with ``least`` to ``most`` rows in a tile.  In units of two tiles
    ``side`` is 0 for the first and 1 for the second; in units that compare a
    tile with itself it is 2.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    per_tile = F.greatest(F.lit(least), F.least(F.lit(most), F.ceil(F.col("_rows") / across)))
    dealt = (rows.join(sizes, group)
             .withColumn("_tiles", F.ceil(F.col("_rows") / per_tile))
             .withColumn("_tile", F.pmod(F.xxhash64(key), "_tiles"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1))))
    low, high = F.least("_tile", "_other"), F.greatest("_tile", "_other")
    side = F.when(low == high, 2).when(F.col("_tile") == low, 0).otherwise(1)
    return (dealt.withColumn("unit", F.xxhash64(group, low, high)).withColumn("side", side)
            .drop("_rows", "_tiles", "_tile", "_other"))


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit from batches sorted by ``unit``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("unit").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and held[0].column("unit")[0].as_py() != ids[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def compare_units(paired: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None],
                  schema: str) -> DataFrame:
    """Apply ``compare`` to each unit of :func:`tile_pairs`."""
    def run(batches):
        for table in units(batches):
            if table.num_rows > 1 and (found := compare(table)) is not None:
                yield found
    return spread(paired, "unit").sortWithinPartitions("unit").mapInArrow(run, schema)


class Forest:
    """Union-find over positions, joined as links are confirmed."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        if i != j:
            self.up[max(i, j)] = min(i, j)
