"""Staging models and marts over the four warehouse tables.

Staging: one cleaned row per exhibition, the paid price options with their
discount columns, and the audience snapshots with their top labels.
Marts: exhibitions running now, regions, price bands and audience shares.

Every model is a function of DataFrames and the reporting day `as_of`, so
Catalyst sees each mart's whole plan: filters reach the Parquet scans and a
mart that needs no cleaned text never runs the text rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.functions import text as X
from curato.operators.pricing import staging_price_columns
from curato.schemas import AGE_COLUMNS


def _day(as_of) -> Column:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


# ---------------------------------------------------------------- lifecycle


def running_on(as_of, start="start_date", end="end_date") -> Column:
    """start <= as_of <= end, both inclusive; NULL dates give NULL."""
    d = _day(as_of)
    return (F.col(start) <= d) & (d <= F.col(end))


def is_active() -> Column:
    return F.coalesce(F.col("is_active"), F.lit(False))


def active_exhibitions(exhibitions: DataFrame, as_of) -> DataFrame:
    """Active exhibitions running on `as_of` (NULL flags or dates exclude)."""
    return exhibitions.where(is_active() & F.coalesce(running_on(as_of), F.lit(False)))


def lifecycle_columns(as_of) -> dict[str, Column]:
    """duration_days, is_currently_on, is_ended and days_remaining on `as_of`."""
    d = _day(as_of)
    remaining = F.datediff(F.col("end_date"), d)
    return {
        "duration_days": F.datediff(F.col("end_date"), F.col("start_date")),
        "is_currently_on": F.coalesce(is_active() & running_on(as_of), F.lit(False)),
        "is_ended": F.coalesce(F.col("end_date") < d, F.lit(False)),
        "days_remaining": F.when(remaining >= 0, remaining),
    }


# ---------------------------------------------------------------- staging

STG_EXHIBITIONS_COLUMNS = (
    "exhibition_id", "title_cleaned", "title_raw", "venue", "location", "address", "latitude",
    "longitude", "start_date", "end_date", "duration_days", "is_currently_on", "is_ended",
    "days_remaining", "hours", "notice", "age_limit", "category", "genre", "day_rank", "week_rank",
    "month_rank", "rank_text", "price_min", "price_max", "price_options_count", "has_discount",
    "prices_raw", "image_url", "detail_url", "is_active", "crawled_at", "updated_at",
)


def stg_exhibitions(exhibitions: DataFrame, as_of) -> DataFrame:
    """One cleaned row per stored exhibition, active or not."""
    life = lifecycle_columns(as_of)
    pmin, pmax, pcount = C.price_list_stats("prices_raw")
    derived = {
        "title_cleaned": X.clean_title("title"),
        "title_raw": F.col("title"),
        "hours": X.clean_hours("hours"),
        "notice": X.clean_notice("notice"),
        "rank_text": F.col("rank"),
        "price_min": pmin,
        "price_max": pmax,
        "price_options_count": pcount,
        "has_discount": C.has_discount("prices_raw"),
        **life,
    }
    return exhibitions.select(
        *[(derived[c].alias(c) if c in derived else F.col(c)) for c in STG_EXHIBITIONS_COLUMNS]
    )


STG_PRICES_COLUMNS = (
    "exhibition_id", "seat_grade_name", "price_grade_name", "price_type_name", "price_type_code",
    "sales_price", "origin_price_calc", "discount_rate", "is_discount", "discount_amount",
    "discount_rate_calc", "crawled_at",
)


def stg_exhibition_prices(prices: DataFrame) -> DataFrame:
    """Paid price options with the four discount columns."""
    return staging_price_columns(prices.where(F.col("sales_price") > 0)).select(*STG_PRICES_COLUMNS)


def audience_labels() -> dict[str, Column]:
    """Age shares with NULL as 0, the top age group and the dominant gender."""
    ages = {c: F.coalesce(F.col(c), F.lit(0).cast("decimal(5,2)")).alias(c) for c in AGE_COLUMNS}
    return {
        **ages,
        "top_age_group": C.top_label([F.col(c) for c in AGE_COLUMNS], C.AGE_LABELS),
        "gender_dominant": C.dominant_gender("male_rate", "female_rate"),
    }


STG_STATS_COLUMNS = (
    "exhibition_id", "snapshot_date", "top_age_group", *AGE_COLUMNS, "male_rate", "female_rate",
    "gender_dominant", "crawled_at",
)


def stg_exhibition_stats(stats: DataFrame) -> DataFrame:
    """Every audience snapshot with its top age group and dominant gender."""
    labels = audience_labels()
    return stats.select(
        *[(labels[c].alias(c) if c in labels else F.col(c)) for c in STG_STATS_COLUMNS]
    )


def latest_audience(stats: DataFrame) -> DataFrame:
    """Each exhibition's latest audience snapshot, with its labels."""
    w = Window.partitionBy("exhibition_id").orderBy(F.col("snapshot_date").desc_nulls_last())
    latest = stats.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    labels = audience_labels()
    cols = ("exhibition_id", "snapshot_date", *AGE_COLUMNS, "male_rate", "female_rate",
            "top_age_group", "gender_dominant")
    return latest.select(*[(labels[c].alias(c) if c in labels else F.col(c)) for c in cols])


# ---------------------------------------------------------------- marts

CURRENT_COLUMNS = (
    "exhibition_id", "title", "venue", "location", "address", "latitude", "longitude", "start_date",
    "end_date", "days_remaining", "hours", "age_limit", "category", "genre", "week_rank",
    "day_rank", "month_rank", "rank_text", "price_min", "price_max", "price_options_count",
    "has_discount", *AGE_COLUMNS, "male_rate", "female_rate", "top_age_group", "gender_dominant",
    "image_url", "detail_url", "notice", "crawled_at",
)

AUDIENCE_COLUMNS = (*AGE_COLUMNS, "male_rate", "female_rate", "top_age_group", "gender_dominant")


def dim_current_exhibitions(
    stg_ex: DataFrame, stg_stats: DataFrame, latest_stats_only: bool = False
) -> DataFrame:
    """Exhibitions running now, each paired with every audience snapshot
    (or NULL audience columns when it has none).  With
    `latest_stats_only`, only each exhibition's latest snapshot is used so
    the exhibition id stays unique."""
    base = stg_ex.where(F.col("is_currently_on")).withColumnRenamed("title_cleaned", "title")
    stats = stg_stats
    if latest_stats_only:
        w = Window.partitionBy("exhibition_id").orderBy(F.col("snapshot_date").desc_nulls_last())
        stats = stats.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    stats = stats.select("exhibition_id", *AUDIENCE_COLUMNS)
    return base.join(stats, "exhibition_id", "left").select(*CURRENT_COLUMNS)


LOCATION_COLUMNS = (
    "location", "total_count", "current_count", "discount_count", "share_pct", "avg_price_min",
    "min_price", "max_price", "avg_duration_days",
)


def share_of_total(grouped: DataFrame, count_col: str, scale: int = 1) -> Column:
    """100 * count / total over all rows, rounded half away from zero to
    `scale` decimals; NULL when the total is 0.

    Meant for already aggregated rows (one per group), so the global window
    sees a handful of rows, never the table.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    factor = 10 ** scale
    whole = C.round_half_away(F.col(count_col) * F.lit(100 * factor), total)
    return (whole.cast("decimal(20,0)") / F.lit(factor)).cast(f"decimal({3 + scale},{scale})")


def dim_location_analysis(stg_ex: DataFrame) -> DataFrame:
    """One row per region over active exhibitions."""
    active = stg_ex.where(is_active()).select(
        C.region_or_other("location").alias("location"),
        "is_currently_on",
        "has_discount",
        "price_min",
        "price_max",
        "duration_days",
    )
    positive_min = F.when(F.col("price_min") > 0, F.col("price_min"))
    grouped = active.groupBy("location").agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("is_currently_on")).alias("current_count"),
        F.count_if(F.col("has_discount")).alias("discount_count"),
        F.sum(positive_min).alias("_sum_min"),
        F.count(positive_min).alias("_n_min"),
        F.min(positive_min).alias("min_price"),
        F.max(F.when(F.col("price_max") > 0, F.col("price_max"))).alias("max_price"),
        F.sum("duration_days").alias("_sum_dur"),
        F.count("duration_days").alias("_n_dur"),
    )
    return grouped.select(
        "location",
        "total_count",
        "current_count",
        "discount_count",
        share_of_total(grouped, "total_count").alias("share_pct"),
        C.round_half_away("_sum_min", "_n_min").alias("avg_price_min"),
        "min_price",
        "max_price",
        C.round_half_away("_sum_dur", "_n_dur").alias("avg_duration_days"),
    )


def price_rollup(stg_prices: DataFrame) -> DataFrame:
    """Per exhibition: cheapest and dearest paid option, best discount rate.

    Aggregated before any join, so the mart joins one row per exhibition.
    """
    return stg_prices.groupBy("exhibition_id").agg(
        F.min("sales_price").alias("price_min_actual"),
        F.max("sales_price").alias("price_max_actual"),
        F.max("discount_rate_calc").alias("max_discount_rate"),
    )


PRICE_COLUMNS = (
    "exhibition_id", "title", "location", "category", "is_currently_on", "week_rank",
    "price_range", "price_min_final", "price_max_final", "has_discount", "max_discount_rate",
)


def dim_price_analysis(stg_ex: DataFrame, stg_prices: DataFrame) -> DataFrame:
    """One row per active exhibition: band of the embedded minimum price,
    final prices from the option table (else the embedded list) and the
    best discount rate."""
    rollup = price_rollup(stg_prices)
    active = stg_ex.where(is_active())
    return active.join(rollup, "exhibition_id", "left").select(
        "exhibition_id",
        F.col("title_cleaned").alias("title"),
        "location",
        "category",
        "is_currently_on",
        "week_rank",
        C.price_band("price_min").alias("price_range"),
        F.coalesce("price_min_actual", "price_min").alias("price_min_final"),
        F.coalesce("price_max_actual", "price_max").alias("price_max_final"),
        "has_discount",
        F.col("max_discount_rate").cast("decimal(5,2)").alias("max_discount_rate"),
    )


def category_discount_depth(price_mart: DataFrame) -> DataFrame:
    """Per category of active exhibitions (NULL or empty as 기타): how many
    there are, how many offer a discount type, that share in percent, and
    the mean and best of their best reconstructed discount rates.

    `price_mart` is `dim_price_analysis`; the grouping has one row per
    category, so partial aggregation leaves almost nothing to shuffle."""
    rate = F.col("max_discount_rate")
    cat = F.col("category")
    label = F.when(cat.isNull() | (cat == ""), F.lit(C.OTHER_REGION)).otherwise(cat)
    return price_mart.groupBy(label.alias("category")).agg(
        F.count("*").alias("exhibitions"),
        F.count_if(F.col("has_discount")).alias("with_discount"),
        F.avg(rate.cast("double")).alias("mean_best_discount_rate"),
        F.max(rate).alias("best_discount_rate"),
    ).select(
        "category",
        "exhibitions",
        "with_discount",
        (F.col("with_discount") * F.lit(100.0) / F.col("exhibitions")).alias("discount_share_pct"),
        "mean_best_discount_rate",
        "best_discount_rate",
    )


AGE_GENDER_COLUMNS = (
    "exhibition_id", "title", "location", "category", "week_rank", "price_min", "is_currently_on",
    "has_discount", *AGE_COLUMNS, "male_rate", "female_rate", "top_age_group", "gender_dominant",
    "snapshot_date",
)


def dim_age_gender_analysis(stg_ex: DataFrame, stg_stats: DataFrame) -> DataFrame:
    """One row per active exhibition and audience snapshot day."""
    active = stg_ex.where(is_active()).select(
        "exhibition_id",
        F.col("title_cleaned").alias("title"),
        "location",
        "category",
        "week_rank",
        "price_min",
        "is_currently_on",
        "has_discount",
    )
    stats = stg_stats.select("exhibition_id", *AUDIENCE_COLUMNS, "snapshot_date")
    return stats.join(active, "exhibition_id", "inner").select(*AGE_GENDER_COLUMNS)


# Presentation order of each mart: (column, ascending); ascending keys put NULLs last.
MART_ORDER: dict[str, tuple[tuple[str, bool], ...]] = {
    "dim_current_exhibitions": (("days_remaining", True), ("week_rank", True)),
    "dim_price_analysis": (("price_min_final", True),),
    "dim_age_gender_analysis": (("week_rank", True),),
    "dim_location_analysis": (("total_count", False),),
}


def order_mart(df: DataFrame, mart: str) -> DataFrame:
    """The mart sorted in its declared presentation order."""
    keys = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in MART_ORDER[mart]]
    return df.orderBy(*keys)


def build_models(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """All seven models, as lazy DataFrames, from the warehouse tables."""
    stg_ex = stg_exhibitions(tables["exhibition_state"], as_of)
    stg_prices = stg_exhibition_prices(tables["price_option_state"])
    stg_stats = stg_exhibition_stats(tables["audience_snapshots"])
    return {
        "stg_exhibitions": stg_ex,
        "stg_exhibition_prices": stg_prices,
        "stg_exhibition_stats": stg_stats,
        "dim_current_exhibitions": dim_current_exhibitions(stg_ex, stg_stats),
        "dim_location_analysis": dim_location_analysis(stg_ex),
        "dim_price_analysis": dim_price_analysis(stg_ex, stg_prices),
        "dim_age_gender_analysis": dim_age_gender_analysis(stg_ex, stg_stats),
    }


STAGING = ("stg_exhibitions", "stg_exhibition_prices", "stg_exhibition_stats")
MARTS = ("dim_current_exhibitions", "dim_location_analysis", "dim_price_analysis", "dim_age_gender_analysis")
