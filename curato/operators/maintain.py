"""Table maintenance as pure functions from (target, batch) to the new table.

Plain Parquet has no MERGE, so each function computes the table's next
state as a DataFrame; the caller writes it to a new location (or replaces
a single day's partition of a snapshot table).  All are set-based joins on
the table keys; no id list is ever collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.operators.dedup import any_null, keep_last
from curato.schemas import EXHIBITIONS, PRICE_KEY, SNAPSHOT_KEY

# Columns of the exhibition table that are written on insert only: stored
# coordinates are never overwritten by a later batch.
INSERT_ONLY = ("latitude", "longitude")


def _ts(value) -> F.Column:
    if isinstance(value, F.Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def conform(df: DataFrame, schema, defaults: dict[str, F.Column] | None = None) -> DataFrame:
    """Select and convert `df` to a table schema.

    JSON text is parsed where the table has a nested column.  A missing or NULL value becomes its column's
    default if there is one; values that don't fit their type become NULL."""
    if not defaults and df.schema.simpleString() == schema.simpleString():
        return df
    types = {f.name: f.dataType for f in df.schema}
    cols = []
    for f in schema.fields:
        own, default = types.get(f.name), (defaults or {}).get(f.name)
        if own is not None and default is None and own.simpleString() == f.dataType.simpleString():
            cols.append(F.col(f.name))
            continue
        if own is None:
            value = F.lit(None).cast(f.dataType)
        elif isinstance(own, T.StringType) and isinstance(f.dataType, (T.ArrayType, T.StructType)):
            value = F.from_json(f.name, f.dataType)
        else:
            value = F.col(f.name).try_cast(f.dataType)
        if default is not None:
            value = F.coalesce(value, default.cast(f.dataType))
        cols.append(value.alias(f.name))
    return df.select(*cols)


def drop_missing_keys(batch: DataFrame, key: str = "exhibition_id", counted: Observation | None = None) -> DataFrame:
    """The rows of `batch` whose key is neither NULL nor ''.

    `counted` gets the number of dropped rows as `dropped`, in the pass that writes the batch."""
    missing = F.coalesce(F.col(key) == "", F.lit(True))
    if counted is not None:
        batch = batch.observe(counted, F.count_if(missing).alias("dropped"))
    return batch.where(~missing)


def upsert_exhibitions(
    target: DataFrame,
    batch: DataFrame,
    run_ts,
    order_by: Sequence[str | F.Column],
) -> DataFrame:
    """Latest-state upsert on exhibition_id.

    Rows without an id are dropped, and the batch is reduced to one row per
    id, the last by `order_by`; an empty order says that ids don't repeat.
    New ids are inserted; matched ids take every batch column, NULLs
    included, except the insert-only coordinates; batch ids become active
    with crawled_at = updated_at = run_ts.  Ids outside the batch are kept
    unchanged.  One full outer join on the key, no per-row lookups.
    """
    b = drop_missing_keys(batch)
    b = conform(keep_last(b, ["exhibition_id"], order_by) if order_by else b, EXHIBITIONS)
    ts = _ts(run_ts)
    b = b.withColumns({"is_active": F.lit(True), "crawled_at": ts, "updated_at": ts, "_in_b": F.lit(True)})
    t = conform(target, EXHIBITIONS).withColumn("_in_t", F.lit(True))
    j = t.alias("t").join(b.alias("b"), F.col("t.exhibition_id") == F.col("b.exhibition_id"), "full_outer")
    return j.selectExpr(*[
        f"IF(t._in_t, t.{n}, b.{n}) AS {n}" if n in INSERT_ONLY else f"IF(b._in_b, b.{n}, t.{n}) AS {n}"
        for n in EXHIBITIONS.names
    ])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key, NULL parts comparing equal, the last by `order_by`."""
    return keep_last(df, list(keys), order_by)


def upsert_prices(
    target: DataFrame,
    batch: DataFrame,
    run_ts,
    order_by: Sequence[str] = ("crawled_at",),
    keys: Sequence[str] = PRICE_KEY,
) -> DataFrame:
    """Upsert price options on the four-part key.

    Rows without an exhibition are dropped, and the batch keeps one row per
    key (NULL parts equal).  Stored rows whose
    key has no NULL part and equals a batch key are replaced; batch rows
    with a NULL key part are appended (they never match); stored options
    missing from the batch stay.  Batch rows get crawled_at = run_ts.
    """
    b = drop_missing_keys(batch)
    b = latest_per_key(b, keys, list(order_by)) if order_by else b
    b = b.withColumn("crawled_at", _ts(run_ts))
    b = b.select(*target.columns)
    matchable = b.where(~any_null(keys)).select(*keys).distinct()
    kept = target.join(matchable, list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(b)


def upsert_snapshots(
    target_day: DataFrame,
    batch: DataFrame,
    as_of,
    run_ts,
    keys: Sequence[str] = ("exhibition_id",),
) -> DataFrame:
    """The new rows of one snapshot day.

    `target_day` holds the rows already stored for `as_of`; `batch` one row
    per id for that day.  Batch ids replace or insert their row (with
    snapshot_date = as_of and crawled_at = run_ts); stored ids absent from
    the batch keep their row.  Only that day is touched, so a same-day
    rerun replaces just the ids it contains.
    """
    day = F.lit(as_of).cast("date")
    b = drop_missing_keys(batch).withColumn("snapshot_date", day).withColumn("crawled_at", _ts(run_ts))
    b = b.select(*target_day.columns)
    kept = target_day.join(b.select(*keys).distinct(), list(keys), "left_anti").select(*target_day.columns)
    return kept.unionByName(b)


def replace_day(table: DataFrame, new_day: DataFrame, as_of) -> DataFrame:
    """The whole snapshot table with the `as_of` day replaced by `new_day`."""
    day = F.lit(as_of).cast("date")
    return table.where(~F.col("snapshot_date").eqNullSafe(day)).unionByName(new_day.select(*table.columns))


def mark_inactive(target: DataFrame, seen_ids: DataFrame, run_ts) -> DataFrame:
    """Active rows whose id is not in `seen_ids` become inactive with
    updated_at = run_ts.  Inactive and NULL-active rows are untouched and
    seen rows are not reactivated.  The caller guards an empty id set.
    """
    seen = seen_ids.select("exhibition_id").distinct().withColumn("_seen", F.lit(True))
    j = target.join(seen, "exhibition_id", "left")
    drop = F.coalesce(F.col("is_active"), F.lit(False)) & F.col("_seen").isNull()
    changed = {"is_active": F.lit(False), "updated_at": _ts(run_ts)}
    j = j.withColumns({c: F.when(drop, new).otherwise(F.col(c)) for c, new in changed.items() if c in target.columns})
    return j.select(*target.columns)


def deactivation_counts(target: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """One row: ids seen, and active rows that the run will deactivate.

    Both counts come from one outer join and one aggregate."""
    seen = seen_ids.select("exhibition_id").distinct().withColumn("_seen", F.lit(True))
    t = target.select("exhibition_id", "is_active").withColumn("_stored", F.lit(True))
    j = t.join(seen, "exhibition_id", "full_outer")
    return j.agg(
        F.count_if(F.col("_seen").isNotNull()).alias("seen"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False)) & F.col("_seen").isNull()).alias("deactivated"),
    )


def cascade_delete(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """Every table without the rows of the removed exhibition ids."""
    gone = ids.select("exhibition_id").distinct()
    return {name: df.join(gone, "exhibition_id", "left_anti") for name, df in tables.items()}


__all__ = [
    "INSERT_ONLY",
    "SNAPSHOT_KEY",
    "cascade_delete",
    "conform",
    "deactivation_counts",
    "drop_missing_keys",
    "latest_per_key",
    "mark_inactive",
    "replace_day",
    "upsert_exhibitions",
    "upsert_prices",
    "upsert_snapshots",
]
