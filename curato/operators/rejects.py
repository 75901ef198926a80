"""Landed values that the warehouse can't store.

Parsers read what they can and leave the rest NULL, so a price with a typo or a title that is too long
would be lost without a trace, or fail the load.  Here every value behind a stored column is held against
its type and limit.  A row's broken rules are gathered in one array, so each feed is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.functions import variants as V
from curato.schemas import COORD, SHARE, TEXT_LIMITS
from curato.sources import feeds as P

LARGEST_INT = 2**31


def _rule(field: str, value: Column, reason: Column) -> Column:
    return F.when(reason.isNotNull(), F.struct(F.lit(field).alias("field"), value.alias("value"), reason.alias("reason")))


def text_rule(field: str, text: Column, limit: int) -> Column:
    """Text longer than its column."""
    return _rule(field, text, F.when(F.length(text) > limit, "length"))


def date_rule(field: str, v: Column) -> Column:
    """Text that is no date; missing, null and empty values and the number 0 are never rejected."""
    text = V.text_or(v, None)
    blank = (text == "") | (V.is_numeric_type(V.variant_type(v)) & (F.try_variant_get(v, "$", "double") == 0))
    return _rule(field, text, F.when(~blank & C.compact_date(text).isNull(), "unreadable"))


def number_rule(field: str, v: Column, kind=None, pattern: str = C.NUMBER_TEXT) -> Column:
    """A value that is no number, or too large for its type: a decimal, or a whole number where `kind` is None.

    Missing, null and empty values and the number 0 are never rejected."""
    is_text = V.variant_type(v) == "STRING"
    text = F.try_variant_get(v, "$", "string")
    number = F.when(is_text, F.when(text.rlike(pattern), text.try_cast("double"))).otherwise(F.try_variant_get(v, "$", "double"))
    fits = number.try_cast(kind).isNotNull() if kind else (number < LARGEST_INT) & (number > -LARGEST_INT - 1)
    blank = v.isNull() | F.is_variant_null(v) | (is_text & (text == ""))
    return _rule(field, text, F.when(blank, None).when(number.isNull(), "unreadable").when(~fits, "range"))


def _broken(df: DataFrame, feed: str, key: Column, rules: list[Column]) -> DataFrame:
    found = df.select("run_id", F.lit(feed).alias("feed"), key.alias("key"), F.explode(F.array_compact(F.array(*rules))).alias("r"))
    return found.select("run_id", "feed", "key", "r.field", "r.value", "r.reason")


def _limits(columns: list[str], table: str = "exhibition_state") -> list[Column]:
    return [text_rule(c, F.col(c), TEXT_LIMITS[table][c]) for c in columns]


def rejected_listing(feed: DataFrame) -> DataFrame:
    """Values of listed exhibitions, and listed items that have no code at all."""
    item = F.col("item")
    rows = P.read_listing(feed, "item")
    columns = ["exhibition_id", "title", "venue", "location", "image_url", "rank", "age_limit", "category"]
    dates = [date_rule("start_date", V.field(item, "startDate")), date_rule("end_date", V.field(item, "endDate"))]
    title = V.text_or(V.field(item, "goodsName"))
    keyless = P.listing_items(feed, with_code=False)
    return _broken(rows, "listing_pages", F.col("exhibition_id"), _limits(columns) + dates).union(
        _broken(keyless, "listing_pages", F.lit(None).cast("string"), [_rule("exhibition_id", title, F.lit("no key"))])
    )


def rejected_summaries(feed: DataFrame) -> DataFrame:
    d = F.col("d")
    columns = ["title", "venue", "category", "genre", "age_limit", "image_url", "rank"]
    ranks = [number_rule(f"{p}_rank", V.field(d, f"{p}Rank"), pattern=C.WHOLE_TEXT) for p in ("day", "week", "month")]
    dates = [date_rule("start_date", V.field(d, "playStartDate")), date_rule("end_date", V.field(d, "playEndDate"))]
    rows = P.read_summaries(feed, "d")
    return _broken(rows, "summary_feed", F.col("exhibition_id"), _limits(columns) + ranks + dates)


def rejected_places(feed: DataFrame) -> DataFrame:
    rows = P.place_payloads(feed).withColumn("address", V.text_or(V.field("d", "placeAddress")))
    points = [number_rule(c, V.field("d", c), COORD) for c in ("latitude", "longitude")]
    return _broken(rows, "place_feed", F.col("key"), [*_limits(["address"]), *points])


def rejected_prices(feed: DataFrame) -> DataFrame:
    item = F.col("i")
    columns = ["seat_grade", "seat_grade_name", "price_grade", "price_grade_name", "price_type_code", "price_type_name"]
    prices = [
        number_rule("sales_price", item["salesPrice"]), number_rule("item_origin_price", item["originPrice"]),
        number_rule("item_discount_rate", item["discountRate"], SHARE),
    ]
    return _broken(P.price_items(feed, "i"), "price_feed", F.col("exhibition_id"), _limits(columns, "price_option_state") + prices)


def rejected_stats(feed: DataFrame) -> DataFrame:
    shares = V.field("d", "ageGender")
    rules = [number_rule(column, V.field(shares, name), SHARE) for column, name in P.RATE_FIELDS]
    return _broken(P.stats_payloads(feed), "booking_stats_feed", F.col("key"), rules)


def rejected_values(feeds) -> DataFrame:
    """Different values that can't be stored: run_id, feed, key, field, value and reason.

    Reasons are 'length' (text over its limit), 'range' (a number too large for its type), 'unreadable' (no number or
    date) and 'no key' (a listed item without a code, by its title)."""
    return reduce(DataFrame.union, [
        rejected_listing(feeds.listing_pages), rejected_summaries(feeds.summary_feed), rejected_places(feeds.place_feed),
        rejected_prices(feeds.price_feed), rejected_stats(feeds.booking_stats_feed),
    ]).distinct()
