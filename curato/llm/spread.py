"""Joins that bring a value per key to rows of which many may share one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt into.
PARTS = 64


def attach(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: Column) -> DataFrame:
    """`rows` with the columns of `facts`, which has one row for every key that occurs in `rows`.

    The rows of a key are dealt into `PARTS` parts by `spread_by`.  The facts are copied only to the
    parts that exist, so a key that holds a third of all rows is joined by many tasks.  `keys` hold no nulls.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    copied = dealt.select(*keys, "_part").distinct().join(facts, keys)
    return dealt.join(copied, [*keys, "_part"]).drop("_part")
