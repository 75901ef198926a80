"""Explicit schemas for the landed feeds and the warehouse tables.

Nothing is inferred: every read names its schema, so a malformed file
fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = (
    "listing_pages",
    "summary_feed",
    "place_feed",
    "price_feed",
    "best_price_feed",
    "booking_stats_feed",
)

DETAIL_FEEDS = FEEDS[1:]

# Prices asked for once more in each run; no part of a run's batch.
PRICE_POLL = "price_poll_feed"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)

PRICE_ELEMENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("seat_grade", T.StringType()),
        T.StructField("origin_price", T.IntegerType()),
        T.StructField("discount_rate", T.DecimalType(5, 2)),
    ]
)

PRICE_LIST = T.ArrayType(PRICE_ELEMENT)

COORD = T.DecimalType(10, 7)
SHARE = T.DecimalType(5, 2)


def _struct(fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


EXHIBITIONS = _struct(
    [
        ("exhibition_id", T.StringType()),
        ("title", T.StringType()),
        ("venue", T.StringType()),
        ("location", T.StringType()),
        ("address", T.StringType()),
        ("longitude", COORD),
        ("latitude", COORD),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("hours", T.StringType()),
        ("age_limit", T.StringType()),
        ("category", T.StringType()),
        ("genre", T.StringType()),
        ("day_rank", T.IntegerType()),
        ("week_rank", T.IntegerType()),
        ("month_rank", T.IntegerType()),
        ("rank", T.StringType()),
        ("image_url", T.StringType()),
        ("detail_url", T.StringType()),
        ("notice", T.StringType()),
        ("prices_raw", PRICE_LIST),
        ("is_active", T.BooleanType()),
        ("crawled_at", T.TimestampNTZType()),
        ("updated_at", T.TimestampNTZType()),
    ]
)

PRICE_OPTIONS = _struct(
    [
        ("exhibition_id", T.StringType()),
        ("seat_grade", T.StringType()),
        ("seat_grade_name", T.StringType()),
        ("price_grade", T.StringType()),
        ("price_grade_name", T.StringType()),
        ("price_type_code", T.StringType()),
        ("price_type_name", T.StringType()),
        ("sales_price", T.IntegerType()),
        ("origin_price", T.IntegerType()),
        ("discount_rate", SHARE),
        ("crawled_at", T.TimestampNTZType()),
    ]
)

AUDIENCE = _struct(
    [
        ("exhibition_id", T.StringType()),
        ("age10_rate", SHARE),
        ("age20_rate", SHARE),
        ("age30_rate", SHARE),
        ("age40_rate", SHARE),
        ("age50_rate", SHARE),
        ("male_rate", SHARE),
        ("female_rate", SHARE),
        ("stats_raw", T.StringType()),
        ("snapshot_date", T.DateType()),
        ("crawled_at", T.TimestampNTZType()),
    ]
)

RANKS = _struct(
    [
        ("exhibition_id", T.StringType()),
        ("day_rank", T.IntegerType()),
        ("week_rank", T.IntegerType()),
        ("month_rank", T.IntegerType()),
        ("prices_raw", PRICE_LIST),
        ("snapshot_date", T.DateType()),
        ("crawled_at", T.TimestampNTZType()),
    ]
)

# The four warehouse tables, by their stored names.
WAREHOUSE = {
    "exhibition_state": EXHIBITIONS,
    "price_option_state": PRICE_OPTIONS,
    "audience_snapshots": AUDIENCE,
    "rank_snapshots": RANKS,
}

PRICE_KEY = ("exhibition_id", "seat_grade", "price_grade", "price_type_code")
SNAPSHOT_KEY = ("exhibition_id", "snapshot_date")

AGE_COLUMNS = ("age10_rate", "age20_rate", "age30_rate", "age40_rate", "age50_rate")
GENDER_COLUMNS = ("male_rate", "female_rate")

# Declared character limits of the warehouse text columns.
TEXT_LIMITS = {
    "exhibition_state": {
        "exhibition_id": 50,
        "title": 500,
        "venue": 300,
        "location": 50,
        "address": 500,
        "age_limit": 100,
        "category": 100,
        "genre": 100,
        "rank": 100,
        "image_url": 500,
        "detail_url": 500,
    },
    "price_option_state": {
        "exhibition_id": 50,
        "seat_grade": 20,
        "seat_grade_name": 100,
        "price_grade": 20,
        "price_grade_name": 300,
        "price_type_code": 20,
        "price_type_name": 100,
    },
}
