"""Run reports: warehouse totals, top regions and top weekly ranks, batch
region counts and per-run load counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.columns import OTHER_REGION
from curato.operators.dedup import keep_last
from curato.schemas import PRICE_KEY


def _active_flag():
    return F.coalesce(F.col("is_active"), F.lit(False))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias(name))


def combine_rows(frames: list[DataFrame], names: list[str] | None = None) -> DataFrame:
    """Single-row count frames side by side, as one row.

    Each frame's columns are turned into (name, value) rows, which a union and one aggregate
    fold back, so no join between the frames is needed and each is computed once.
    """
    stacked = reduce(DataFrame.union, [df.unpivot([], df.columns, "k", "v") for df in frames])
    names = names or [c for df in frames for c in df.columns]
    return stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])


REPORT_COLUMNS = ("total", "active", "history", "prices", "stats_records", "price_collected")
REPORT_SCHEMA = "total BIGINT, active BIGINT, history BIGINT, prices BIGINT, stats_records BIGINT, " \
    "price_collected BIGINT, seen BIGINT, deactivated BIGINT"


def warehouse_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: exhibitions, active ones, history rows, price options,
    statistics rows and active exhibitions carrying a price list.

    One aggregate per table, combined without joins."""
    ex = tables["exhibition_state"].agg(
        F.count("*").alias("total"),
        F.count_if(_active_flag()).alias("active"),
        F.count_if(_active_flag() & F.col("prices_raw").isNotNull()).alias("price_collected"),
    )
    return combine_rows(
        [
            ex,
            _count(tables["rank_snapshots"], "history"),
            _count(tables["price_option_state"], "prices"),
            _count(tables["audience_snapshots"], "stats_records"),
        ],
        list(REPORT_COLUMNS),
    )


def top_locations(exhibitions: DataFrame, k: int = 5) -> DataFrame:
    """The k locations with the most active exhibitions.  Grouped on the
    stored value, so NULL is its own group, labelled afterwards; ties by
    location in code-point order with the NULL group after a stored label."""
    grouped = exhibitions.where(_active_flag()).groupBy("location").agg(F.count("*").alias("active_count"))
    label = F.coalesce(F.col("location"), F.lit(OTHER_REGION))
    order = [F.col("active_count").desc(), label.asc(), F.col("location").isNull().asc()]
    top = grouped.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position_no"),
        label.alias("location"),
        "active_count",
    )


def top_weekly(exhibitions: DataFrame, k: int = 5) -> DataFrame:
    """The k active exhibitions with the best (smallest) weekly rank."""
    ranked = exhibitions.where(_active_flag() & F.col("week_rank").isNotNull())
    order = [F.col("week_rank").asc(), F.col("exhibition_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position_no"),
        "exhibition_id",
        "title",
        "week_rank",
    )


def batch_region_counts(batch: DataFrame) -> DataFrame:
    """Batch exhibitions per run and resolved region, NULL or '' as 기타."""
    region = F.coalesce(F.nullif(F.col("location"), F.lit("")), F.lit(OTHER_REGION))
    return batch.groupBy("run_id", region.alias("region")).agg(F.count("*").alias("exhibitions"))


def option_batch(reconstructed: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """The run's price options for batch products, one per four-part key
    (NULL parts equal), the last in source order."""
    opts = reconstructed.join(batch_ids, ["run_id", "exhibition_id"], "left_semi")
    return keep_last(opts, ["run_id", *PRICE_KEY], ["grade_pos", "type_pos", "item_pos"])
