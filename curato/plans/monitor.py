"""Run manifest and landing health.

`complete_runs` turns the manifest into the order in which runs must be
applied.  `feed_health` counts, per run and feed, what landed, failed,
was retried, repeated or came late.  It works from row identities with
their number of copies, so the streaming monitor can feed it with
pre-aggregated micro-batches and get the same answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.schemas import DETAIL_FEEDS, FEEDS
from curato.sources import landed as L

# A response landing more than this long after its run started is late.
LATE_AFTER_HOURS = 12


def complete_runs(manifest: DataFrame) -> DataFrame:
    """One row per finished run in apply order, with its clock and whether
    it reruns an earlier run's day.

    The manifest has one row per run (it does not grow with the data), so
    the global ordering window runs over a few dozen rows."""
    first = Window.partitionBy("run_id").orderBy(
        F.col("completed_at").asc_nulls_last(), F.col("run_ts").asc_nulls_last()
    )
    runs = manifest.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    order = Window.orderBy(F.col("run_ts").asc_nulls_last(), F.col("run_id").asc())
    same_day = Window.partitionBy("as_of").orderBy(F.col("run_ts").asc_nulls_last(), F.col("run_id").asc())
    return runs.select(
        "run_id",
        "as_of",
        "run_ts",
        F.row_number().over(order).cast("int").alias("apply_order"),
        (F.row_number().over(same_day) > 1).alias("is_rerun"),
    )


def run_starts(manifest: DataFrame) -> DataFrame:
    """Earliest run_ts per run in the manifest."""
    return manifest.groupBy("run_id").agg(F.min("run_ts").alias("run_ts"))


def row_identities(feed: DataFrame, feed_name: str) -> DataFrame:
    """Distinct landed rows with their number of copies.

    Identity covers every column; the body enters as its SHA-256 digest so
    the shuffle carries 64 characters instead of whole bodies."""
    return feed.groupBy(
        "run_id", "key", "ok", "http_status", "fetched_at", F.sha2(F.coalesce("body", F.lit("\u0000null")), 256).alias("body_sha"),
        F.col("body").isNull().alias("body_null"),
    ).agg(F.count("*").alias("copies")).withColumn("feed", F.lit(feed_name))


def health_from_identities(identities: DataFrame, manifest: DataFrame) -> DataFrame:
    """feed_health from (feed, run_id, key, ok, fetched_at, copies) rows."""
    ids = identities.groupBy("feed", "run_id", "key", "ok", "http_status", "fetched_at", "body_sha", "body_null").agg(
        F.sum("copies").alias("copies")
    )
    starts = run_starts(manifest)
    late_at = F.col("run_ts") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    rows = ids.join(starts, "run_id", "left")
    per_key = rows.groupBy("feed", "run_id", "key").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(~F.col("ok"), F.col("copies")).otherwise(0)).alias("failed"),
        F.sum(F.col("copies") - 1).alias("dups"),
        F.sum(F.when(F.col("fetched_at") > late_at, F.col("copies")).otherwise(0)).alias("late"),
        F.max("ok").alias("has_ok"),
        F.max(F.col("run_ts").isNotNull()).alias("in_manifest"),
    )
    return per_key.groupBy("run_id", "feed").agg(
        F.sum("rows").cast("bigint").alias("landed_rows"),
        F.count("*").cast("bigint").alias("distinct_keys"),
        F.sum("failed").cast("bigint").alias("failed_rows"),
        F.count_if(~F.col("has_ok")).cast("bigint").alias("failed_keys"),
        F.sum("dups").cast("bigint").alias("duplicate_rows"),
        F.sum("late").cast("bigint").alias("_late"),
        F.max("in_manifest").alias("in_manifest"),
    ).select(
        "run_id",
        "feed",
        "landed_rows",
        "distinct_keys",
        "failed_rows",
        "failed_keys",
        "duplicate_rows",
        F.when(F.col("in_manifest"), F.col("_late")).alias("late_rows"),
        "in_manifest",
    )


def feed_health(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Per run and feed: landed rows, distinct keys, failed rows and keys,
    extra identical copies, late rows and whether the run is in the manifest."""
    identities = reduce(
        lambda a, b: a.unionByName(b), [row_identities(df, name) for name, df in feeds.items()]
    )
    return health_from_identities(identities, manifest)


def unwrap_envelope(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every detail-feed request of every run, classified as usable or not
    under its feed's envelope rules."""
    parts = []
    for name in DETAIL_FEEDS:
        latest = L.latest_responses(feeds[name])
        parts.append(
            latest.select(
                F.lit(name).alias("feed"),
                "run_id",
                "key",
                F.col("has_ok_row"),
                F.coalesce(F.col("has_ok_row") & L.usable(name, L.parsed("body")), F.lit(False)).alias("usable"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


__all__ = ["FEEDS", "complete_runs", "feed_health", "health_from_identities", "place_coordinate_gaps",
           "row_identities", "run_starts", "unwrap_envelope"]


def place_coordinate_gaps(places: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per run, places whose latitude or longitude is unusable (missing, 0
    or unreadable under the lenient rules), with how many of the run's
    product summaries name that place, so geocoding fixes can start with
    the venues hosting most of the catalogue.

    `places` is `read_places` output and `summaries` `read_summaries`
    output.  The per-place product count is a distinct count, which Spark
    plans as an aggregate on (run, place, product) before the count, so
    the hot venue is combined on the map side."""
    gaps = places.where(F.col("latitude").isNull() | F.col("longitude").isNull())
    code = F.col("place_code")
    hosted = (
        summaries.where(code.isNotNull() & (code != ""))
        .groupBy("run_id", "place_code")
        .agg(F.count_distinct("exhibition_id").alias("products"))
    )
    return gaps.join(hosted, ["run_id", "place_code"], "left").select(
        "run_id",
        "place_code",
        "address",
        "latitude",
        "longitude",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
    )
