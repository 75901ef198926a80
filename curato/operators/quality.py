"""Data-quality checks over the warehouse tables.

Each check returns the violating rows (or key values) as a DataFrame;
empty means pass.  `quality_checks` runs the declared set as one summary
with one row per check, and runs every check even when another fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.operators.dedup import any_null
from curato.schemas import PRICE_KEY, SNAPSHOT_KEY, TEXT_LIMITS

# Declared not-null rules, per table.
NOT_NULL = {
    "exhibition_state": ("exhibition_id", "title"),
    "price_option_state": ("exhibition_id", "sales_price"),
    "audience_snapshots": ("exhibition_id", "snapshot_date"),
    "rank_snapshots": ("exhibition_id", "snapshot_date"),
}

# Declared unique keys, per table.
UNIQUE = {
    "exhibition_state": ("exhibition_id",),
    "price_option_state": PRICE_KEY,
    "audience_snapshots": SNAPSHOT_KEY,
    "rank_snapshots": SNAPSHOT_KEY,
}

CHILD_TABLES = ("price_option_state", "audience_snapshots", "rank_snapshots")

_KEY_COLUMNS = ("exhibition_id", "seat_grade", "price_grade", "price_type_code", "snapshot_date")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per violating row and rule: table_name, column_name, exhibition_id."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("column_name"), "exhibition_id")


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Non-NULL key values that occur more than once, with their count."""
    dup = (
        df.where(~any_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    types = {"snapshot_date": "date"}
    return dup.select(
        F.lit(table).alias("table_name"),
        *[
            (F.col(k) if k in keys else F.lit(None).cast(types.get(k, "string"))).alias(k)
            for k in _KEY_COLUMNS
        ],
        "occurrences",
    )


def check_orphans(child: DataFrame, parent: DataFrame, table: str) -> DataFrame:
    """Child rows whose exhibition_id matches no parent row, per id."""
    ids = parent.select("exhibition_id").where(F.col("exhibition_id").isNotNull()).distinct()
    return (
        child.join(ids, "exhibition_id", "left_anti")
        .groupBy("exhibition_id")
        .agg(F.count("*").alias("orphan_rows"))
        .select(F.lit(table).alias("table_name"), "exhibition_id", "orphan_rows")
    )


def check_column_limits(df: DataFrame, table: str, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per stored value longer than its column's character limit."""
    limits = limits or TEXT_LIMITS[table]
    over = [
        F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("text_length")))
        for c, n in limits.items()
    ]
    return df.select("exhibition_id", F.explode(F.array_compact(F.array(*over))).alias("over")).select(
        F.lit(table).alias("table_name"), "over.column_name", "exhibition_id", "over.text_length"
    )


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[t], t, cols) for t, cols in NOT_NULL.items()])


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(tables[t], t, keys) for t, keys in UNIQUE.items()])


def orphan_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parent = tables["exhibition_state"]
    return _union([check_orphans(tables[t], parent, t) for t in CHILD_TABLES])


def limit_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_column_limits(tables[t], t) for t in TEXT_LIMITS])


def _summary(df: DataFrame, table: str, parents: DataFrame | None) -> DataFrame:
    """The failing count of each of a table's checks, from one pass over its rows grouped by key."""
    keys = UNIQUE[table]
    nulls = {c: F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NOT_NULL[table]}
    groups = df.groupBy(*keys).agg(F.count("*").alias("stored_rows"), *nulls.values())
    failing = {f"not_null:{table}.{c}": F.sum(f"null_{c}") for c in nulls}
    failing[f"unique:{table}"] = F.count_if((F.col("stored_rows") > 1) & ~any_null(keys))
    if parents is not None:
        groups = groups.join(parents.withColumn("known", F.lit(True)), "exhibition_id", "left")
        failing[f"orphans:{table}"] = F.sum(F.when(F.col("known").isNull(), F.col("stored_rows")))
    checks = [
        F.struct(F.lit(name).alias("check_name"), F.coalesce(count, F.lit(0)).cast("bigint").alias("failing"))
        for name, count in failing.items()
    ]
    return groups.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check with the number of failing rows (for a
    uniqueness check, of duplicated key values).  Fifteen rows.

    Each table is read once for all of its checks; the ids of the parent
    table are read once more, for the orphans.
    """
    parents = tables["exhibition_state"].select("exhibition_id").where("exhibition_id is not null").distinct()
    return _union([_summary(tables[t], t, parents if t in CHILD_TABLES else None) for t in UNIQUE])
