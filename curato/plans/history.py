"""Analyses over the stored history: rank movement, price-list changes,
listing churn, withdrawn options, venue occupancy, weekly audience trends
and price quartiles per region.

Windows are partitioned by exhibition (a handful of rows per day kept);
day-level comparisons are equi-joins on (exhibition_id, day), never a
window over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.schemas import AGE_COLUMNS


def rank_movement(ranks: DataFrame) -> DataFrame:
    """Per snapshot: the previous stored day of the exhibition, its weekly
    rank then, and the change (positive when the exhibition moved up)."""
    w = Window.partitionBy("exhibition_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_rank = F.lag("week_rank").over(w)
    return ranks.select(
        "exhibition_id",
        "snapshot_date",
        "week_rank",
        prev_date.alias("prev_date"),
        prev_rank.alias("prev_week_rank"),
        (prev_rank - F.col("week_rank")).alias("week_rank_change"),
    )


def price_change_days(ranks: DataFrame) -> DataFrame:
    """Snapshots whose embedded price list differs from the exhibition's
    previous stored snapshot (deep, NULL-safe comparison)."""
    w = Window.partitionBy("exhibition_id").orderBy("snapshot_date")
    with_prev = ranks.select(
        "exhibition_id",
        "snapshot_date",
        "prices_raw",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("prices_raw").over(w).alias("prev_prices"),
    )
    return with_prev.where(
        F.col("prev_date").isNotNull() & ~F.col("prices_raw").eqNullSafe(F.col("prev_prices"))
    ).select(
        "exhibition_id",
        "snapshot_date",
        "prev_date",
        F.when(F.col("prev_prices").isNotNull(), F.size("prev_prices")).alias("options_before"),
        F.when(F.col("prices_raw").isNotNull(), F.size("prices_raw")).alias("options_after"),
    )


def daily_listing_churn(ranks: DataFrame) -> DataFrame:
    """Per stored day: exhibitions listed, newly appeared and dropped out
    compared with the previous stored day."""
    listed = ranks.select("exhibition_id", "snapshot_date").distinct()
    # The distinct days are few (one per day kept), so ordering them in one
    # window is cheap.
    days = listed.select("snapshot_date").distinct()
    day_order = Window.orderBy("snapshot_date")
    chain = days.select(
        "snapshot_date",
        F.lag("snapshot_date").over(day_order).alias("prev_day"),
        F.lead("snapshot_date").over(day_order).alias("next_day"),
    )
    with_days = listed.join(chain, "snapshot_date")
    prev = listed.select("exhibition_id", F.col("snapshot_date").alias("prev_day"), F.lit(True).alias("_was"))
    nxt = listed.select("exhibition_id", F.col("snapshot_date").alias("next_day"), F.lit(True).alias("_stays"))
    flagged = (
        with_days.join(prev, ["exhibition_id", "prev_day"], "left")
        .join(nxt, ["exhibition_id", "next_day"], "left")
    )
    per_day = flagged.groupBy("snapshot_date").agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("_was").isNull()).alias("new_ids"),
    )
    dropped = (
        flagged.where(F.col("next_day").isNotNull() & F.col("_stays").isNull())
        .groupBy(F.col("next_day").alias("snapshot_date"))
        .agg(F.count("*").alias("dropped_ids"))
    )
    return per_day.join(dropped, "snapshot_date", "left").select(
        "snapshot_date",
        "listed",
        "new_ids",
        F.coalesce("dropped_ids", F.lit(0)).cast("bigint").alias("dropped_ids"),
    )


def withdrawn_price_options(prices: DataFrame, exhibitions: DataFrame) -> DataFrame:
    """Stored options with no matching element in the exhibition's
    embedded price list (seat grade, grade name, type and price compared
    exactly, NULL equal to NULL)."""
    elements = exhibitions.select(
        "exhibition_id", F.explode("prices_raw").alias("e")
    ).select(
        "exhibition_id",
        F.col("e.seat_grade").alias("_sg"),
        F.col("e.name").alias("_name"),
        F.col("e.type").alias("_type"),
        F.col("e.price").alias("_price"),
    ).distinct()
    p = prices.alias("p")
    e = elements.alias("e")
    cond = (
        (F.col("p.exhibition_id") == F.col("e.exhibition_id"))
        & F.col("p.seat_grade_name").eqNullSafe(F.col("e._sg"))
        & F.col("p.price_grade_name").eqNullSafe(F.col("e._name"))
        & F.col("p.price_type_name").eqNullSafe(F.col("e._type"))
        & F.col("p.sales_price").eqNullSafe(F.col("e._price"))
    )
    return p.join(e, cond, "left_anti").select(
        "exhibition_id", "seat_grade_name", "price_grade_name", "price_type_name", "sales_price", "crawled_at"
    )


def venue_occupancy(exhibitions: DataFrame, first_day, last_day) -> DataFrame:
    """Per venue and day of [first_day, last_day]: exhibitions running there
    and their share of all running exhibitions that day.

    Each exhibition expands to at most the days of the window, and the
    aggregation is partial, so a venue hosting much of the catalogue is
    combined on the map side."""
    lo = F.lit(dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day)
    hi = F.lit(dt.date.fromisoformat(last_day) if isinstance(last_day, str) else last_day)
    ex = exhibitions.where(
        F.col("venue").isNotNull() & (F.col("venue") != "")
        & (F.col("start_date") <= hi) & (F.col("end_date") >= lo)
        & (F.col("start_date") <= F.col("end_date"))
    )
    days = ex.select(
        "venue",
        F.explode(F.sequence(F.greatest("start_date", lo), F.least("end_date", hi))).alias("on_day"),
    )
    per_venue = days.groupBy("venue", "on_day").agg(F.count("*").alias("running"))
    per_day = per_venue.groupBy("on_day").agg(F.sum("running").alias("_day_total"))
    return per_venue.join(per_day, "on_day").select(
        "venue",
        "on_day",
        "running",
        (F.col("running") / F.col("_day_total")).cast("double").alias("share"),
    )


def audience_weekly_trend(stats: DataFrame) -> DataFrame:
    """Weekly (Monday-based) mean audience shares per exhibition."""
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date")
    names = {**{c: "mean_" + c.replace("_rate", "") for c in AGE_COLUMNS},
             "male_rate": "mean_male", "female_rate": "mean_female"}
    return stats.groupBy("exhibition_id", week.alias("week_start")).agg(
        F.count("*").alias("snapshots"),
        *[F.avg(F.col(c).cast("double")).alias(n) for c, n in names.items()],
    )


def approx_price_quantiles(prices: DataFrame, exhibitions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of paid option prices per region.

    percentile_approx keeps a bounded sketch per group and merges sketches
    across partitions, so a region holding much of the catalogue costs no
    more memory than any other; its rank error is at most n / accuracy."""
    regions = exhibitions.select("exhibition_id", C.region_or_other("location").alias("location"))
    paid = prices.where(F.col("sales_price") > 0).join(regions, "exhibition_id")
    q = F.percentile_approx("sales_price", [0.25, 0.5, 0.75], accuracy)
    return paid.groupBy("location").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "location",
        "n",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )
