"""Upserts on plain Parquet tables, expressed as joins.

Without a table format there is no MERGE, so an upsert is a full outer join
of target and source on NULL-safe keys with a presence marker on each side:

* key only in the source          -> inserted;
* key in both and the guard holds -> the source's columns replace the
  target's (a source NULL overwrites a value); ``created_timestamp`` is kept
  and ``updated_timestamp`` refreshed;
* otherwise                       -> the target row is kept as it is.

The functions here are pure (DataFrame in, DataFrame out); storing the result
is the caller's job (see :mod:`pitlane.sources.lakehouse`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.dedup import keep_first
from pitlane.operators.sets import null_safe_on

CREATED, UPDATED = "created_timestamp", "updated_timestamp"
KEY_HASH = "_key_hash"


class DuplicateSourceKeys(ValueError):
    """The incoming rows hold two rows for one key."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when two source rows share a key (NULL matching NULL)."""
    dup = (source.groupBy(*keys).count().where(F.col("count") > 1)
                 .limit(1).collect())
    if dup:
        raise DuplicateSourceKeys(
            f"source holds more than one row for key {dup[0].asDict()}")


def add_audit_stamps(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Equal ``created_timestamp`` and ``updated_timestamp`` on every row."""
    now = now if now is not None else F.current_timestamp()
    return df.withColumns({CREATED: now, UPDATED: now})


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           version: str | None = None,
           update_cols: Sequence[str] | None = None,
           now: Column | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` and return the whole merged table.

    ``version`` names a column compared as a guard: a match is updated only
    when the source value is not older than the stored one.  Without it the
    last write wins.  ``update_cols`` limits which columns a match updates
    (default: every non-key, non-audit column).  The output keeps the
    target's column order; audit stamps are added when the target has them.
    """
    now = now if now is not None else F.current_timestamp()
    cols = target.columns
    audited = CREATED in cols
    business = [c for c in cols if c not in (CREATED, UPDATED)]
    update_cols = list(update_cols) if update_cols is not None else [
        c for c in business if c not in keys]

    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols],
                      F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in business],
                      F.lit(True).alias("s__present"))
    tk = t.withColumnsRenamed({f"t__{k}": f"k__t__{k}" for k in keys})
    sk = s.withColumnsRenamed({f"s__{k}": f"k__s__{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"k__t__{k}").eqNullSafe(F.col(f"k__s__{k}"))
    joined = tk.join(sk, cond, "full_outer")

    t_in = F.coalesce(F.col("t__present"), F.lit(False))
    s_in = F.coalesce(F.col("s__present"), F.lit(False))
    if version is not None:
        guard = (F.col(f"t__{version}").isNull()
                 | (F.col(f"s__{version}") >= F.col(f"t__{version}")))
    else:
        guard = F.lit(True)
    take = s_in & (~t_in | guard)

    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(t_in, F.col(f"k__t__{c}"))
                        .otherwise(F.col(f"k__s__{c}")).alias(c))
        elif c == CREATED:
            out.append(F.when(t_in, F.col(f"t__{c}")).otherwise(now).alias(c))
        elif c == UPDATED:
            out.append(F.when(take, now).otherwise(F.col(f"t__{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(take, F.col(f"s__{c}"))
                        .otherwise(F.col(f"t__{c}")).alias(c))
        else:
            out.append(F.when(t_in, F.col(f"t__{c}"))
                        .otherwise(F.col(f"s__{c}")).alias(c))
    merged = joined.select(*out)
    return merged if audited else merged.select(*business)


def with_key_hash(df: DataFrame, keys: Sequence[str], like: DataFrame | None = None) -> DataFrame:
    """Add a hash of the key, taken as the types that the columns have in ``like``."""
    return df.withColumn(KEY_HASH, F.xxhash64(*[F.col(k).cast((like or df).schema[k].dataType) for k in keys]))


def upsert_few(target: DataFrame, source: DataFrame, keys: Sequence[str],
               stored_by: Sequence[str] = (), **options) -> DataFrame:
    """The same as :func:`upsert`, for tables that share few keys.

    Only rows whose key may be on both sides are merged.  They are told from the
    others by a hash of the key, which is small enough for Spark to send it to the
    larger side, so the others need not move; a chance match does no harm, as
    merging compares the keys themselves.  The target is read more than once.
    Merged rows are brought together by ``stored_by``, the columns the table is
    partitioned by.
    """
    now = options.pop("now", None)
    now = now if now is not None else F.current_timestamp()
    stored, incoming = with_key_hash(target, keys), with_key_hash(source, keys, target)
    again = stored.join(incoming.select(KEY_HASH), KEY_HASH, "left_semi")
    met = again.select(KEY_HASH)
    merged = upsert(again.drop(KEY_HASH), incoming.join(met, KEY_HASH, "left_semi"), keys, now=now, **options)
    if stored_by:
        merged = merged.hint("rebalance", *[F.col(c) for c in stored_by])
    kept = stored.join(incoming.select(KEY_HASH), KEY_HASH, "left_anti").select(*target.columns)
    new = add_audit_stamps(incoming.join(met, KEY_HASH, "left_anti"), now).select(*target.columns)
    return kept.unionByName(new).unionByName(merged)


def upsert_ranked(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  order: Sequence[Column], now: Column | None = None,
                  gather: Sequence[str] = ()) -> DataFrame:
    """Merge by re-ranking: per key keep the first of stored and incoming rows.

    Used where one version may arrive split over several pieces (stream
    micro-batches): the survivor is chosen by the same total ``order`` as a
    one-shot dedup, so the result does not depend on how rows were split.
    ``created_timestamp`` of a stored key is kept; ``updated_timestamp``
    changes only when the survivor changes.  With ``gather``, some of the keys, rows
    are brought together in the order of these, so that a table partitioned by the
    first of them can be written without another move.
    """
    now = now if now is not None else F.current_timestamp()
    business = [c for c in target.columns if c not in (CREATED, UPDATED)]
    stored = target.withColumn("_stored", F.lit(True))
    incoming = (source.select(*business)
                      .withColumns({CREATED: F.lit(None).cast("timestamp"),
                                    UPDATED: F.lit(None).cast("timestamp"),
                                    "_stored": F.lit(False)}))
    both = stored.unionByName(incoming)
    if gather:
        both = both.repartitionByRange(*gather)
    # The first-insert time is taken over the same key window as the ranking,
    # so both share one shuffle.
    both = both.withColumn("_first_created",
                           F.min(CREATED).over(Window.partitionBy(*keys)))
    best = keep_first(both, keys, list(order) + [F.col("_stored").desc()])
    out = []
    for c in target.columns:
        if c == CREATED:
            out.append(F.coalesce(F.col("_first_created"), now).alias(c))
        elif c == UPDATED:
            out.append(F.when(F.col("_stored"), F.col(UPDATED))
                        .otherwise(now).alias(c))
        else:
            out.append(F.col(c))
    return best.select(*out)


def update_matched(target: DataFrame, keys: Sequence[str], match: DataFrame,
                   condition: Column, updates: dict[str, Column]) -> DataFrame:
    """Update rows whose key is in ``match`` and that meet ``condition``.

    Never inserts.  ``updates`` maps column names to new values.
    """
    marked = match.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(marked, null_safe_on(target, marked, keys), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & condition
    out = []
    for c in target.columns:
        col = target[c]
        if c in updates:
            col = F.when(hit, updates[c]).otherwise(target[c])
        out.append(col.alias(c))
    return joined.select(*out)
