"""Joins of rows with one fact per key, where many rows may share a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may get before they are dealt to several.
TASK_ROWS = 100_000


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: Column, counts: DataFrame) -> DataFrame:
    """`rows` with the columns of `facts`, which has one row per key at most; rows without a fact or a key stay.

    `counts` has the keys and about how many `rows` each has, from wherever that is cheap to tell.  Keys with more than
    `TASK_ROWS` are dealt into as many parts as they need, by `spread_by`, and only their facts are copied.
    """
    hot = counts.select(*keys, F.ceil(F.col("rows") / TASK_ROWS).alias("_parts")).where(F.col("_parts") > 1)
    parts = F.coalesce("_parts", F.lit(1).cast("bigint"))
    dealt = rows.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts)).drop("_parts")
    copied = facts.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"], "left").drop("_part")
