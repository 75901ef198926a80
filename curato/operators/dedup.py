"""Ordered deduplication: keep the first or the last row per key.

Keys compare with NULL equal to NULL (window partitioning does that).
`row_number() == 1` is planned by Spark as a WindowGroupLimit, which
pre-limits each key on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return [c.desc_nulls_last() if descending else c.asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The first row per key in `order_by` order."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, descending=False))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The last row per key in `order_by` order (NULL key parts compare equal)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, descending=True))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond
