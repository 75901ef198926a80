"""Runnable jobs over a data folder.

Each job takes a SparkSession and the folder holding the landed feeds,
the run manifest and the warehouse tables (`<name>.parquet` each), runs
the library's operators over the whole tables and returns a DataFrame.

Parameters default to what the data implies:
- the warehouse tables hold the state of the day before the first
  complete run, so the reporting day `as_of` defaults to that day;
- a run defaults to the first complete run in apply order;
- a run's scheduled start is 06:00 on its day.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.functions import text as X
from curato.operators import maintain as M
from curato.operators import pricing
from curato.operators import quality as Q
from curato.operators.rejects import rejected_values
from curato.plans import history as H
from curato.plans import models as MD
from curato.plans import monitor as MON
from curato.plans import reports as R
from curato.plans import versions as VS
from curato.plans.batch import DETAIL_BASE_URL, Feeds, batch_exhibitions, build_batch
from curato.plans.batch import enriched_listing, price_lists, reconstructed_prices, resolve_location, titled_listing
from curato.plans.load import EmptyBatchError, Warehouse, apply_batch
from curato.plans.publish import publish_models
from curato.plans.replay import judge_runs, replay_runs, run_effects
from curato.plans.tested import model_checks, publish_tested
from curato.schemas import FEEDS, PRICE_KEY, PRICE_POLL, WAREHOUSE
from curato.session import new_workspace
from curato.sources import feeds as P
from curato.sources import landed as L

log = logging.getLogger("curato")

# The vendor's daily schedule: runs start at 06:00 local time.
SCHEDULED_START = dt.time(6, 0)

# Exhibitions that ended this many days before the reporting day and are
# no longer listed are purged with their child rows.
RETENTION_DAYS = 60


# ---------------------------------------------------------------- helpers


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return Warehouse.at(root).tables(spark)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Warehouse.at(root).read(spark, name)


def runs(spark: SparkSession, root: str) -> DataFrame:
    return MON.complete_runs(L.read_manifest(spark, root))


def run_info(spark: SparkSession, root: str, run_id: str | None = None) -> dict:
    """(run_id, as_of, run_ts, apply_order) of a complete run; the first one by default.

    The manifest holds one row per run, so this reads a single small row."""
    r = runs(spark, root)
    r = r.where(F.col("run_id") == run_id) if run_id else r.where(F.col("apply_order") == 1)
    row = r.select("run_id", "as_of", "run_ts", "apply_order").first()
    if row is None:
        raise ValueError(f"no complete run {run_id!r} in the manifest")
    return row.asDict()


def state_day(spark: SparkSession, root: str) -> dt.date:
    """The day the stored warehouse describes: the day before the first complete run."""
    return run_info(spark, root)["as_of"] - dt.timedelta(days=1)


def scheduled_start(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, SCHEDULED_START)


def _as_of(spark, root, as_of):
    if as_of is None:
        return state_day(spark, root)
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def _feed(spark, root, name):
    return L.read_feed(spark, root, name)


# ---------------------------------------------------------------- lifecycle and models


def active_exhibitions_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Exhibitions that are active and running on the reporting day."""
    day = _as_of(spark, root, as_of)
    ex = _table(spark, root, "exhibition_state")
    return MD.active_exhibitions(ex, day).select(
        "exhibition_id", "title", "venue", "location", "start_date", "end_date", "week_rank"
    )


def lifecycle_columns_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Duration, running, ended and days-remaining flags of every stored exhibition."""
    day = _as_of(spark, root, as_of)
    cols = MD.lifecycle_columns(day)
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", *[cols[c].alias(c) for c in ("duration_days", "is_currently_on", "is_ended", "days_remaining")]
    )


def _models(spark, root, as_of):
    return MD.build_models(_tables(spark, root), _as_of(spark, root, as_of))


def stg_exhibitions_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staging model: one cleaned row per stored exhibition."""
    return _models(spark, root, as_of)["stg_exhibitions"]


def stg_exhibition_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of paid price options with their discount columns."""
    return MD.stg_exhibition_prices(_table(spark, root, "price_option_state"))


def stg_exhibition_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of audience snapshots with their top labels."""
    return MD.stg_exhibition_stats(_table(spark, root, "audience_snapshots"))


def dim_current_exhibitions_job(spark: SparkSession, root: str, as_of=None,
                                latest_stats_only: bool = False) -> DataFrame:
    """Mart of exhibitions running on the reporting day with audience shares."""
    day = _as_of(spark, root, as_of)
    t = _tables(spark, root)
    stg_ex = MD.stg_exhibitions(t["exhibition_state"], day)
    stg_stats = MD.stg_exhibition_stats(t["audience_snapshots"])
    return MD.dim_current_exhibitions(stg_ex, stg_stats, latest_stats_only)


def dim_location_analysis_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mart with one row per region over active exhibitions."""
    return _models(spark, root, as_of)["dim_location_analysis"]


def dim_price_analysis_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mart with one row per active exhibition: price band, final prices, best discount."""
    return _models(spark, root, as_of)["dim_price_analysis"]


def dim_age_gender_analysis_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mart with one row per active exhibition and audience snapshot day."""
    return _models(spark, root, as_of)["dim_age_gender_analysis"]


def category_discount_depth_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per category of active exhibitions: discount offer share and depth."""
    return MD.category_discount_depth(_models(spark, root, as_of)["dim_price_analysis"])


def price_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest, dearest paid option and best discount per exhibition."""
    stg = MD.stg_exhibition_prices(_table(spark, root, "price_option_state"))
    return MD.price_rollup(stg)


def latest_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Each exhibition's latest audience snapshot with its labels."""
    return MD.latest_audience(_table(spark, root, "audience_snapshots"))


def refresh_models_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rebuild all seven models into a fresh folder and report their sizes."""
    day = _as_of(spark, root, as_of)
    out = new_workspace(spark, "models")
    return publish_models(spark, _tables(spark, root), day, out)


def model_checks_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The tests declared for the models, each with its failing rows or ids."""
    return model_checks(_models(spark, root, as_of))


def publish_tested_models_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rebuild and test all models, and publish those that pass as tables."""
    return publish_tested(spark, _tables(spark, root), _as_of(spark, root, as_of), new_workspace(spark, "tested-models"))


# ---------------------------------------------------------------- column jobs over stored rows


def price_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Band of each stored exhibition's cheapest paid embedded price."""
    ex = _table(spark, root, "exhibition_state")
    pmin, _, _ = C.price_list_stats("prices_raw")
    return ex.select("exhibition_id", pmin.alias("price_min")).select(
        "exhibition_id", "price_min", C.price_band("price_min").alias("price_range")
    )


def price_list_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and count of paid prices in each embedded price list."""
    pmin, pmax, n = C.price_list_stats("prices_raw")
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", pmin.alias("price_min"), pmax.alias("price_max"), n.alias("price_options_count")
    )


def has_discount_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each embedded price list offers a discount type."""
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", C.has_discount("prices_raw").alias("has_discount")
    )


def clean_title_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored titles without one leading bracketed tag."""
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", X.clean_title("title").alias("title_cleaned"), F.col("title").alias("title_raw")
    )


def clean_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored viewing-hours text reduced to the hours."""
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", X.clean_hours("hours").alias("hours_cleaned")
    )


def clean_notice_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored notices without boilerplate heading, bracket groups and symbols."""
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", X.clean_notice("notice").alias("notice_cleaned")
    )


def strip_html_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored notices with tags and entities replaced by spaces."""
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id", X.strip_html("notice").alias("notice_text")
    )


def tag_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Region of each stored exhibition's address and venue."""
    return _table(spark, root, "exhibition_state").select(
        "exhibition_id",
        C.tag_region("address").alias("address_region"),
        C.tag_region("venue").alias("venue_region"),
    )


def rank_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Display label of the ranks of every stored rank snapshot."""
    return _table(spark, root, "rank_snapshots").select(
        "exhibition_id", "snapshot_date", C.rank_label("day_rank", "week_rank", "month_rank").alias("rank_text")
    )


# ---------------------------------------------------------------- reports and checks


def top_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """The five regions with the most active exhibitions."""
    return R.top_locations(_table(spark, root, "exhibition_state"))


def top_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    """The five active exhibitions with the best weekly rank."""
    return R.top_weekly(_table(spark, root, "exhibition_state"))


def warehouse_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The run report's warehouse totals."""
    return R.warehouse_counts(_tables(spark, root))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows breaking a declared not-null rule."""
    return Q.not_null_violations(_tables(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once where a table promises uniqueness."""
    return Q.unique_violations(_tables(spark, root))


def check_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose exhibition does not exist."""
    return Q.orphan_violations(_tables(spark, root))


def check_column_limits_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored text values longer than their column's character limit."""
    return Q.limit_violations(_tables(spark, root))


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """All declared checks, one row per check with its failing count."""
    return Q.quality_checks(_tables(spark, root))


def latest_price_options_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored row per price-option key (NULL parts equal)."""
    prices = _table(spark, root, "price_option_state")
    latest = M.latest_per_key(prices, PRICE_KEY, ["crawled_at"])
    return latest.select(*PRICE_KEY, "price_type_name", "sales_price", "origin_price", "discount_rate", "crawled_at")


# ---------------------------------------------------------------- history analyses


def rank_movement_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day weekly rank movement in the stored history."""
    return H.rank_movement(_table(spark, root, "rank_snapshots"))


def price_change_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an embedded price list changed from the previous snapshot."""
    return H.price_change_days(_table(spark, root, "rank_snapshots"))


def daily_listing_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """Per stored day: listed, new and dropped exhibitions."""
    return H.daily_listing_churn(_table(spark, root, "rank_snapshots"))


def withdrawn_price_options_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored options missing from their exhibition's embedded price list."""
    return H.withdrawn_price_options(_table(spark, root, "price_option_state"), _table(spark, root, "exhibition_state"))


def venue_occupancy_job(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    """Per venue and day of the month of the first complete run: running exhibitions and share."""
    if first_day is None:
        start = run_info(spark, root)["as_of"].replace(day=1)
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        first_day, last_day = start, nxt - dt.timedelta(days=1)
    return H.venue_occupancy(_table(spark, root, "exhibition_state"), first_day, last_day)


def audience_weekly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean audience shares per exhibition."""
    return H.audience_weekly_trend(_table(spark, root, "audience_snapshots"))


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of paid option prices per region."""
    return H.approx_price_quantiles(_table(spark, root, "price_option_state"), _table(spark, root, "exhibition_state"))


# ---------------------------------------------------------------- maintenance over stored rows


def mark_inactive_job(spark: SparkSession, root: str, run_id: str | None = None, run_ts=None) -> DataFrame:
    """Deactivate stored exhibitions that a run's summary requests did not cover."""
    info = run_info(spark, root, run_id)
    ts = run_ts or scheduled_start(info["as_of"])
    ex = _table(spark, root, "exhibition_state")
    seen = _feed(spark, root, "summary_feed").where(F.col("run_id") == info["run_id"]).select(
        F.col("key").alias("exhibition_id")
    )
    counts = M.deactivation_counts(ex, seen).first()
    log.info("mark_inactive %s: seen=%s deactivated=%s", info["run_id"], counts["seen"], counts["deactivated"])
    out = ex if counts["seen"] == 0 else M.mark_inactive(ex, seen, ts)
    return out.select("exhibition_id", "is_active", "updated_at")


def cascade_delete_job(spark: SparkSession, root: str, ended_before=None) -> DataFrame:
    """Purge inactive exhibitions that ended before the retention cut-off,
    with their price options, audience snapshots and rank history; each
    table is written anew and the removed and remaining rows are reported."""
    if ended_before is None:
        ended_before = state_day(spark, root) - dt.timedelta(days=RETENTION_DAYS)
    tables = _tables(spark, root)
    ex = tables["exhibition_state"]
    ids = ex.where((F.col("is_active") == F.lit(False)) & (F.col("end_date") < F.lit(ended_before)))
    kept = M.cascade_delete(tables, ids)
    out = new_workspace(spark, "purge")
    rows = []
    for name in WAREHOUSE:
        path = f"{out}/{name}.parquet"
        kept[name].write.mode("overwrite").parquet(path)
        remaining = spark.read.schema(WAREHOUSE[name]).parquet(path)
        rows.append((name, tables[name], remaining))
    parts = [
        R.combine_rows([before.agg(F.count("*").alias("before")), after.agg(F.count("*").alias("remaining"))])
        .select(F.lit(name).alias("table_name"), (F.col("before") - F.col("remaining")).alias("removed"), "remaining")
        for name, before, after in rows
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- feeds


def _summaries(spark, root):
    return P.summary_payloads(_feed(spark, root, "summary_feed"))


def compact_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Summaries' compact run dates as dates."""
    d = F.col("d")
    s = _summaries(spark, root).select(
        "run_id", "exhibition_id",
        F.try_variant_get(P.V.field(d, "playStartDate"), "$", "string").alias("raw_start"),
        F.try_variant_get(P.V.field(d, "playEndDate"), "$", "string").alias("raw_end"),
    )
    return s.select(
        "run_id", "exhibition_id",
        "raw_start", C.compact_date("raw_start").alias("start_date"),
        "raw_end", C.compact_date("raw_end").alias("end_date"),
    )


def compact_datetime_job(spark: SparkSession, root: str) -> DataFrame:
    """Summaries' run start and end as minute timestamps: each compact date
    with the vendor's opening minute 0000 read as yyyyMMddHHmm text."""
    d = F.col("d")
    s = _summaries(spark, root).select(
        "run_id", "exhibition_id",
        F.concat(F.try_variant_get(P.V.field(d, "playStartDate"), "$", "string"), F.lit("0000")).alias("raw_start"),
        F.concat(F.try_variant_get(P.V.field(d, "playEndDate"), "$", "string"), F.lit("2359")).alias("raw_end"),
    )
    return s.select(
        "run_id", "exhibition_id",
        "raw_start", C.compact_datetime("raw_start").alias("starts_at"),
        "raw_end", C.compact_datetime("raw_end").alias("ends_at"),
    )


def lenient_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Summaries' ranks read as integers with the lenient rules."""
    d = F.col("d")
    return _summaries(spark, root).select(
        "run_id", "exhibition_id",
        *[C.lenient_int(P.V.field(d, src)).alias(dst)
          for dst, src in (("day_rank", "dayRank"), ("week_rank", "weekRank"), ("month_rank", "monthRank"))],
    )


def normalize_urls_job(spark: SparkSession, root: str, base_url: str = DETAIL_BASE_URL) -> DataFrame:
    """Summaries' image links made absolute and their detail links."""
    d = F.col("d")
    return _summaries(spark, root).select(
        "run_id", "exhibition_id",
        C.first_image(
            P.V.text_or(P.V.field(d, "goodsLargeImageUrl"), None), P.V.text_or(P.V.field(d, "goodsSmallImageUrl"), None)
        ).alias("image_url"),
        C.detail_url(base_url, F.col("exhibition_id")).alias("detail_url"),
    )


def split_template_job(spark: SparkSession, root: str) -> DataFrame:
    """Summaries' description templates split into hours and notice."""
    d = F.col("d")
    s = _summaries(spark, root).select(
        "run_id", "exhibition_id", P.V.text_or(P.V.field(d, "displayTemplate"), None).alias("t")
    ).withColumn("lines", X.template_lines("t"))
    hours, notice = X.split_lines("lines", "t")
    return s.select("run_id", "exhibition_id", hours.alias("hours"), notice.alias("notice"))


def read_listing_job(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages of every run expanded into one row per exhibition."""
    return P.read_listing(_feed(spark, root, "listing_pages"))


def listing_cutoff_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each run's listing was cut short."""
    return P.listing_cutoff(_feed(spark, root, "listing_pages"))


def read_summaries_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed product summaries of every run."""
    return P.read_summaries(_feed(spark, root, "summary_feed"))


def read_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed places of every run."""
    return P.read_places(_feed(spark, root, "place_feed"))


def read_best_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed best prices of every run."""
    return P.read_best_prices(_feed(spark, root, "best_price_feed"))


def flatten_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Price trees of every run unnested into one row per option."""
    return P.flatten_prices(_feed(spark, root, "price_feed"))


def read_booking_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed booking statistics of every run."""
    return P.read_booking_stats(_feed(spark, root, "booking_stats_feed"))


def fallback_discount_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run and product, the fallback discount rate."""
    feed = _feed(spark, root, "best_price_feed")
    products = feed.select("run_id", F.col("key").alias("exhibition_id")).distinct()
    return pricing.fallback_discount(P.read_best_prices(feed), products)


def reconstruct_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Options with best prices overlaid and list prices imputed."""
    feeds = Feeds.read(spark, root)
    return reconstructed_prices(feeds).select(*pricing.RECONSTRUCTED_COLUMNS)


def collect_price_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run and product, the embedded price list."""
    return price_lists(Feeds.read(spark, root))


def batch_exhibitions_job(spark: SparkSession, root: str, base_url: str = DETAIL_BASE_URL) -> DataFrame:
    """Every run's exhibition batch."""
    return batch_exhibitions(Feeds.read(spark, root), base_url)


def batch_region_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch exhibitions per run and region."""
    return R.batch_region_counts(batch_exhibitions(Feeds.read(spark, root)))


def resolve_location_job(spark: SparkSession, root: str) -> DataFrame:
    """How each batch exhibition's region was decided."""
    return resolve_location(enriched_listing(Feeds.read(spark, root)))


def complete_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete runs in apply order."""
    return runs(spark, root)


def feed_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Landing counts per run and feed."""
    feeds = {name: _feed(spark, root, name) for name in FEEDS}
    return MON.feed_health(feeds, L.read_manifest(spark, root))


def place_coordinate_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Places with unusable coordinates per run, with the products they host."""
    return MON.place_coordinate_gaps(P.read_places(_feed(spark, root, "place_feed")),
                                     P.read_summaries(_feed(spark, root, "summary_feed")))


def unwrap_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    """Usability of every detail-feed request of every run."""
    feeds = {name: _feed(spark, root, name) for name in FEEDS}
    return MON.unwrap_envelope(feeds)


def conform_tables_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """A run's batch as it would be written, every row as JSON text: table_name, exhibition_id and stored.

    All columns have their table's type, JSON text is parsed, and is_active and crawled_at are set."""
    info = run_info(spark, root, run_id)
    batch = build_batch(Feeds.read(spark, root, info["run_id"]))
    defaults = {"is_active": F.lit(True), "crawled_at": F.lit(info["run_ts"])}
    day = {"snapshot_date": F.lit(info["as_of"])}
    parts = {
        "exhibition_state": M.conform(batch.exhibitions, WAREHOUSE["exhibition_state"], defaults),
        "price_option_state": M.conform(batch.options, WAREHOUSE["price_option_state"], defaults),
        "audience_snapshots": M.conform(batch.stats, WAREHOUSE["audience_snapshots"], defaults | day),
        "rank_snapshots": M.conform(batch.exhibitions, WAREHOUSE["rank_snapshots"], defaults | day),
    }
    rows = [df.select(F.lit(name).alias("table_name"), "exhibition_id", F.to_json(F.struct("*")).alias("stored")) for name, df in parts.items()]
    return reduce(DataFrame.union, rows)


def rejected_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed values that don't fit their column, of all complete runs, to a quarantine table."""
    rejected = rejected_values(Feeds.read(spark, root).of_runs(runs(spark, root)))
    path = new_workspace(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


# ---------------------------------------------------------------- loads


def load_counts_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Rows a run writes to each table after deduplication, ids seen and deactivated."""
    info = run_info(spark, root, run_id)
    batch = build_batch(Feeds.read(spark, root, info["run_id"]))
    ex = batch.exhibitions.select("exhibition_id").distinct()
    counts = M.deactivation_counts(_table(spark, root, "exhibition_state"), ex)
    n = ex.agg(F.count("*").alias("exhibitions"))
    p = batch.options.agg(F.count("*").alias("prices"))
    s = batch.stats.agg(F.count("*").alias("stats"))
    return R.combine_rows([n, p, s, counts]).select(
        "exhibitions", "prices", "stats", F.col("exhibitions").alias("history"), "seen", "deactivated"
    )


def daily_crawl_load_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Apply one complete run to the stored warehouse, in a new folder, and report."""
    info = run_info(spark, root, run_id)
    batch = build_batch(Feeds.read(spark, root, info["run_id"]))
    folder = new_workspace(spark, "daily-load")
    return apply_batch(spark, Warehouse.at(root), batch, info["as_of"], info["run_ts"], folder).report


def exhibition_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """How each exhibition's title, venue and dates changed over all complete runs."""
    complete = runs(spark, root)
    return VS.exhibition_versions(titled_listing(Feeds.read(spark, root).of_runs(complete)), complete)


def run_over_run_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Polled prices that differ from the run before."""
    return VS.price_changes(P.flatten_prices(_feed(spark, root, PRICE_POLL)), runs(spark, root))


def repair_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the exhibition table anew with missing coordinates found in the landed places, and report them."""
    repaired = VS.repair_coordinates(
        _table(spark, root, "exhibition_state"), P.read_summaries(_feed(spark, root, "summary_feed")),
        P.read_places(_feed(spark, root, "place_feed")), runs(spark, root),
    )
    path = L.table_path(new_workspace(spark, "repaired"), "exhibition_state")
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path).select("exhibition_id", "latitude", "longitude", "source")


def guarded_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply all complete runs in order, except those whose listing was cut short, and report each run's effect."""
    complete = runs(spark, root)
    feeds = Feeds.read(spark, root).of_runs(complete)
    batch = build_batch(feeds).computed(spark)
    ids = batch.exhibitions.select("run_id", "exhibition_id")
    judged = judge_runs(complete, P.listing_ends(feeds.listing_pages), ids)
    stored = Warehouse.at(root)
    replay_runs(spark, stored, batch, judged, new_workspace(spark, "guarded-loads"))
    return run_effects(spark, stored.read(spark, "exhibition_state"), ids, judged)


def daily_refresh_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The scheduled daily job: load one run, rebuild all models, log the summary.

    A run with an empty batch writes nothing and gives no row."""
    info = run_info(spark, root, run_id)
    batch = build_batch(Feeds.read(spark, root, info["run_id"]))
    folder = new_workspace(spark, "daily-refresh")
    try:
        result = apply_batch(spark, Warehouse.at(root), batch, info["as_of"], info["run_ts"], folder)
    except EmptyBatchError:
        log.warning("run %s has an empty batch; nothing loaded", info["run_id"])
        return spark.createDataFrame([], R.REPORT_SCHEMA)
    sizes = publish_models(spark, result.warehouse.tables(spark), info["as_of"], f"{folder}/models")
    log.info("run %s: %s", info["run_id"], result.report.first().asDict())
    log.info("models: %s", {r["model"]: r["row_count"] for r in sizes.collect()})
    return result.report


# ---------------------------------------------------------------- streaming


def ingest_new_runs_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the manifest and apply every complete run in order to the stored
    warehouse, republishing the models after each; report the last run over the
    final tables.

    The job goes on from what `state_root` holds; by default it starts anew."""
    from curato.streaming.ingest import IngestState, last_report, start_ingest

    state = IngestState(state_root or new_workspace(spark, "ingest"))
    base = Warehouse.at(root)
    query = start_ingest(spark, root, base, state)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {query.exception()}")
    return last_report(spark, state)


def landing_monitor_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the six feeds and keep per-run, per-feed landing counts.

    The job goes on from what `state_root` holds; by default it starts anew."""
    from curato.streaming.monitor import current_health, start_monitor

    state_root = state_root or new_workspace(spark, "landing-monitor")
    query = start_monitor(spark, root, state_root)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"landing monitor failed: {query.exception()}")
    return current_health(spark, state_root, L.read_manifest(spark, root))
