"""Building a run's batch from its landed feeds.

A batch is three DataFrames keyed by run_id: exhibitions (listing rows
enriched by summary, place, region tagging and the collected price list),
price options (reconstructed, for listed products) and audience statistics
(for listed products).  All are lazy plans; a listing row stays in place
when its detail feeds fail.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.operators import pricing
from curato.operators.spread import join_facts
from curato.plans.reports import option_batch
from curato.session import checkpoint_root
from curato.sources import feeds as P
from curato.sources import landed as L

# Base address of the vendor's detail pages.
DETAIL_BASE_URL = "https://tickets.example-vendor.test"

BATCH_COLUMNS = (
    "run_id", "exhibition_id", "title", "venue", "location", "address", "latitude", "longitude",
    "start_date", "end_date", "hours", "age_limit", "category", "genre", "day_rank", "week_rank",
    "month_rank", "rank", "image_url", "detail_url", "notice", "prices_raw", "is_active",
)


@dataclass
class Feeds:
    """The six landed feeds (every run, or one run's rows)."""

    listing_pages: DataFrame
    summary_feed: DataFrame
    place_feed: DataFrame
    price_feed: DataFrame
    best_price_feed: DataFrame
    booking_stats_feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, run_id: str | None = None) -> "Feeds":
        frames = {}
        for name in ("listing_pages", "summary_feed", "place_feed", "price_feed",
                     "best_price_feed", "booking_stats_feed"):
            df = L.read_feed(spark, root, name)
            if run_id is not None:
                df = df.where(F.col("run_id") == run_id)
            frames[name] = df
        return cls(**frames)

    def of_runs(self, runs: DataFrame) -> "Feeds":
        """The rows of the given runs; `runs` has one row per run."""
        ids = F.broadcast(runs.select("run_id"))
        return Feeds(**{name: feed.join(ids, "run_id", "left_semi") for name, feed in vars(self).items()})


def _picked(s: str, fallback: str) -> F.Column:
    sc = F.col(s)
    return F.when(sc.isNotNull() & (sc.cast("string") != ""), sc).otherwise(F.col(fallback))


def titled_listing(feeds: Feeds) -> DataFrame:
    """Title, venue and dates of every listed exhibition, as in the batch, without its other columns."""
    texts = ("title", "venue", "start_date", "end_date")
    s = P.read_summaries(feeds.summary_feed).select("run_id", "exhibition_id", *[F.col(c).alias("s_" + c) for c in texts])
    j = P.read_listing(feeds.listing_pages).join(s, ["run_id", "exhibition_id"], "left")
    return j.select("run_id", "exhibition_id", *[_picked("s_" + c, c).alias(c) for c in texts])


def enriched_listing(feeds: Feeds, base_url: str = DETAIL_BASE_URL) -> DataFrame:
    """Listing rows joined with their summary and place (both optional)."""
    listing = P.read_listing(feeds.listing_pages)
    summaries = P.read_summaries(feeds.summary_feed)
    places = P.read_places(feeds.place_feed)
    s = summaries.select(
        "run_id", "exhibition_id",
        *[F.col(c).alias("s_" + c) for c in summaries.columns if c not in ("run_id", "exhibition_id")],
        F.lit(True).alias("_has_s"),
    )
    p = places.select(
        "run_id",
        F.col("place_code").alias("s_place_code"),
        F.col("address").alias("p_address"),
        F.col("latitude").alias("p_latitude"),
        F.col("longitude").alias("p_longitude"),
        F.lit(True).alias("_has_p"),
    )
    j = listing.join(s, ["run_id", "exhibition_id"], "left")
    # One venue hosts about a tenth of all exhibitions.  A place is asked for once for each of its exhibitions.
    asked = feeds.place_feed.groupBy("run_id", F.col("key").alias("s_place_code")).agg(F.count("*").alias("rows"))
    j = j.withColumn("s_place_code", F.nullif("s_place_code", F.lit("")))
    j = join_facts(j, p, ["run_id", "s_place_code"], F.col("exhibition_id"), asked)
    venue = _picked("s_venue", "venue")
    return j.select(
        "run_id",
        "exhibition_id",
        _picked("s_title", "title").alias("title"),
        venue.alias("venue"),
        F.col("location").alias("listing_location"),
        F.col("p_address").alias("address"),
        F.col("p_latitude").alias("latitude"),
        F.col("p_longitude").alias("longitude"),
        _picked("s_start_date", "start_date").alias("start_date"),
        _picked("s_end_date", "end_date").alias("end_date"),
        F.col("s_hours").alias("hours"),
        _picked("s_age_limit", "age_limit").alias("age_limit"),
        _picked("s_category", "category").alias("category"),
        F.col("s_genre").alias("genre"),
        F.col("s_day_rank").alias("day_rank"),
        F.col("s_week_rank").alias("week_rank"),
        F.col("s_month_rank").alias("month_rank"),
        _picked("s_rank", "rank").alias("rank"),
        _picked("s_image_url", "image_url").alias("image_url"),
        C.detail_url(base_url, F.col("exhibition_id")).alias("detail_url"),
        F.col("s_notice").alias("notice"),
    )


def resolved_location(df: DataFrame) -> F.Column:
    """The listing region, replaced by the tagged place address when that is
    non-empty (even when the tag is NULL), then by the tagged venue when the
    result is NULL or empty."""
    addr, venue = F.col("address"), F.col("venue")
    step = F.when(addr.isNotNull() & (addr != ""), C.tag_region(addr)).otherwise(F.col("listing_location"))
    fallback = F.when(venue.isNotNull() & (venue != ""), C.tag_region(venue))
    return F.when(step.isNull() | (step == ""), fallback).otherwise(step)


def resolve_location(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "run_id", "exhibition_id", "listing_location", "address", "venue",
        resolved_location(enriched).alias("location"),
    )


def reconstructed_prices(feeds: Feeds) -> DataFrame:
    """Flattened options with best prices overlaid and list prices imputed;
    keeps the raw element name used by the embedded price list."""
    items = P.price_items(feeds.price_feed)
    best = P.read_best_prices(feeds.best_price_feed)
    return pricing.reconstruct_prices(items, best)


def price_lists(feeds: Feeds, reconstructed: DataFrame | None = None) -> DataFrame:
    """Per (run_id, product) landed in the price feed, its price list or NULL."""
    rec = reconstructed if reconstructed is not None else reconstructed_prices(feeds)
    lists = pricing.collect_price_list(rec)
    products = feeds.price_feed.select("run_id", F.col("key").alias("exhibition_id")).distinct()
    return products.join(lists, ["run_id", "exhibition_id"], "left")


def batch_exhibitions(feeds: Feeds, base_url: str = DETAIL_BASE_URL,
                      reconstructed: DataFrame | None = None) -> DataFrame:
    """One row per listed exhibition and run, enriched and priced."""
    enriched = enriched_listing(feeds, base_url)
    rec = reconstructed if reconstructed is not None else reconstructed_prices(feeds)
    lists = pricing.collect_price_list(rec)
    located = enriched.withColumn("location", resolved_location(enriched))
    return located.join(lists, ["run_id", "exhibition_id"], "left").select(
        *[c for c in BATCH_COLUMNS if c not in ("prices_raw", "is_active")],
        "prices_raw",
        F.lit(True).alias("is_active"),
    ).select(*BATCH_COLUMNS)


@dataclass
class Batch:
    """A run's batch: exhibitions, their price options and statistics."""

    exhibitions: DataFrame
    options: DataFrame
    stats: DataFrame
    is_computed: bool = False

    def computed(self, spark: SparkSession) -> "Batch":
        """The batch computed once and kept in the shared checkpoint folder."""
        if self.is_computed:
            return self
        checkpoint_root(spark)
        with ThreadPoolExecutor(3) as pool:
            return Batch(*pool.map(lambda df: df.checkpoint(), (self.exhibitions, self.options, self.stats)), True)

    def of_run(self, run_id: str) -> "Batch":
        """One run's part of the batch."""
        parts = (df.where(F.col("run_id") == run_id) for df in (self.exhibitions, self.options, self.stats))
        return Batch(*parts, self.is_computed)


def build_batch(feeds: Feeds, base_url: str = DETAIL_BASE_URL, reconstructed: DataFrame | None = None) -> Batch:
    """Exhibitions, price options (one per four-part key, last in source
    order) and statistics, all restricted to listed products."""
    rec = reconstructed if reconstructed is not None else reconstructed_prices(feeds)
    ex = batch_exhibitions(feeds, base_url, rec)
    ids = P.read_listing(feeds.listing_pages).select("run_id", "exhibition_id")
    options = option_batch(rec, ids)
    stats = P.read_booking_stats(feeds.booking_stats_feed).join(ids, ["run_id", "exhibition_id"], "left_semi")
    return Batch(ex, options, stats)
