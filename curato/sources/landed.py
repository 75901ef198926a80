"""Landed HTTP responses: reading the feed tables, picking the response
that counts for each request, and the vendor's envelope rules.

A feed table holds one row per HTTP response:
`run_id, key, ok, http_status, body, fetched_at`.  A request may be retried
(a later row with the same run and key) and a response may be landed twice.
The response that counts is the ok row with the latest `fetched_at`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions import variants as V
from curato.schemas import FEED_SCHEMA, FEEDS, MANIFEST_SCHEMA, PRICE_POLL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """One landed feed, with its explicit schema."""
    if feed not in (*FEEDS, PRICE_POLL):
        raise ValueError(f"unknown feed {feed!r}")
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(root, feed))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The run manifest: one row per finished run (rows may repeat)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(root, "crawl_runs"))


def latest_responses(feed: DataFrame) -> DataFrame:
    """One row per (run_id, key): whether any ok row exists, and the body of
    the ok row with the latest fetched_at (NULL when there is none).

    Written as an aggregate rather than a window so that a hot key (a venue
    fetched once per product) is pre-aggregated on the map side instead of
    landing whole in one task.
    """
    latest = F.max(F.when(F.col("ok"), F.struct("fetched_at", "body")))
    return feed.groupBy("run_id", "key").agg(F.max("ok").alias("has_ok_row"), latest.alias("latest")).select(
        "run_id", "key", "has_ok_row", "latest.body", "latest.fetched_at"
    )


def parsed(body: Column | str = "body") -> Column:
    """The body as a variant; NULL when it is not JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def envelope_message(v) -> Column:
    return F.try_variant_get(V._col(v), "$.common.message", "string")


def envelope_data(v) -> Column:
    return F.variant_get(V._col(v), "$.data", "variant")


def has_key(v, name: str) -> Column:
    """True when the variant is an object holding key `name`."""
    keys = F.map_keys(F.try_variant_get(V._col(v), "$", "map<string,variant>"))
    return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))


def object_payload(v) -> Column:
    """`data` of a successful envelope when it is a non-empty object, else NULL."""
    data = envelope_data(v)
    ok = (envelope_message(v) == "success") & (V.object_size(data) > 0)
    return F.when(ok, data)


def array_payload(v) -> Column:
    """`data` of a successful envelope when it is an array (empty allowed)."""
    data = envelope_data(v)
    ok = (envelope_message(v) == "success") & V.array_size(data).isNotNull()
    return F.when(ok, data)


def stats_payload(v) -> Column:
    """`data` of a successful statistics envelope: a non-empty object, or
    non-empty JSON text of an object, as an object variant."""
    data = envelope_data(v)
    success = envelope_message(v) == "success"
    is_text = V.variant_type(data) == "STRING"
    text = F.try_variant_get(data, "$", "string")
    from_text = V.as_object(F.try_parse_json(text))
    obj = F.when(V.object_size(data).isNotNull(), F.when(V.object_size(data) > 0, data)).when(
        is_text & (text != ""), from_text
    )
    return F.when(success, obj)


def usable(feed_name: str, v) -> Column:
    """Whether a parsed body passes the envelope rules of its feed.

    The body must be a JSON object whose `common.message` is exactly
    'success' and whose `data` is a non-empty object or array.  A price
    body without a `common` key is itself the data; best prices need an
    array (an empty one is usable); statistics may carry their object as
    non-empty JSON text.
    """
    v = V._col(v)
    data = envelope_data(v)
    success = envelope_message(v) == "success"
    non_empty = (V.object_size(data) > 0) | (V.array_size(data) > 0)
    is_object = V.object_size(v).isNotNull()
    if feed_name == "price_feed":
        bare = is_object & ~has_key(v, "common") & (V.object_size(v) > 0)
        rule = bare | (is_object & has_key(v, "common") & success & non_empty)
    elif feed_name == "best_price_feed":
        rule = is_object & success & V.array_size(data).isNotNull()
    elif feed_name == "booking_stats_feed":
        text = (V.variant_type(data) == "STRING") & (F.try_variant_get(data, "$", "string") != "")
        rule = is_object & success & (non_empty | text)
    else:
        rule = is_object & success & non_empty
    return F.coalesce(rule, F.lit(False))
