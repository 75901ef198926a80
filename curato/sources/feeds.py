"""Parsers of the six landed feeds into typed DataFrames.

Each parser takes the landed feed DataFrame (every run at once) and returns
one typed row per usable response or per item, keyed by `run_id`.  Bodies
are parsed on the executors with `try_parse_json` / `from_json`; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.functions import text as X
from curato.functions import variants as V
from curato.sources import landed as L


def _usable_objects(feed: DataFrame, payload) -> DataFrame:
    """Latest ok response per (run_id, key) with its payload variant `d`.

    The payload is exploded from a zero-or-one element array instead of
    being filtered on: a filter would be pushed below the projection and
    parse every body a second time."""
    latest = L.latest_responses(feed).select("run_id", "key", L.parsed("body").alias("v"))
    one_or_none = F.array_compact(F.array(payload(F.col("v"))))
    return latest.select("run_id", "key", F.explode(one_or_none).alias("d"))


# ---------------------------------------------------------------- listing


def _listing_pages(feed: DataFrame) -> DataFrame:
    """Per landed page: its number, its items (variant array) and badness."""
    latest = L.latest_responses(feed).select(
        "run_id",
        F.col("key").try_cast("int").alias("page"),
        L.parsed("body").alias("v"),
    )
    v = F.col("v")
    bare = F.try_variant_get(v, "$", "array<variant>")
    top_list = F.try_variant_get(v, "$.list", "array<variant>")
    data_list = F.try_variant_get(v, "$.data.list", "array<variant>")
    top_list_value = F.variant_get(v, "$.list", "variant")
    # `list` wins when it is truthy; an empty list (or empty value) falls through.
    list_truthy = (F.size(top_list) > 0) | (
        top_list.isNull() & top_list_value.isNotNull() & ~F.is_variant_null(top_list_value)
        & (F.coalesce(V.object_size(top_list_value), F.lit(1)) > 0)
        & (F.coalesce(F.try_variant_get(top_list_value, "$", "string"), F.lit("x")) != "")
    )
    items = F.when(bare.isNotNull(), bare).when(
        V.object_size(v).isNotNull(), F.when(list_truthy, top_list).otherwise(data_list)
    )
    return latest.select(
        "run_id",
        "page",
        items.alias("items"),
        F.coalesce(F.size(items) > 0, F.lit(False)).alias("good"),
        v.isNotNull().alias("readable"),
    )


def _cutoffs(pages: DataFrame) -> DataFrame:
    """First bad page per run (NULL when every landed page is good)."""
    return pages.groupBy("run_id").agg(
        F.min(F.when(~F.col("good"), F.col("page"))).alias("first_bad_page")
    )


def listing_ends(feed: DataFrame) -> DataFrame:
    """Per run: the first bad page, and whether the listing was cut there.

    A listing normally ends with a valid page without items.  It was cut if the first bad page failed or isn't
    JSON, or if any later page landed."""
    pages = _listing_pages(feed).select("run_id", "page", "good", "readable")
    bad = F.struct("page", "readable")
    ends = pages.groupBy("run_id").agg(F.min(F.when(~F.col("good"), bad)).alias("bad"), F.max("page").alias("last_page"))
    cut = ~F.col("bad.readable") | (F.col("last_page") > F.col("bad.page"))
    return ends.select("run_id", F.col("bad.page").alias("first_bad_page"), F.coalesce(cut, F.lit(False)).alias("is_cut"))


def _goods_code(item) -> tuple:
    code = V.field(item, "goodsCode")
    t = V.variant_type(code)
    text = F.try_variant_get(code, "$", "string")
    valid = (
        code.isNotNull()
        & ~F.is_variant_null(code)
        & ~(V.is_numeric_type(t) & (F.try_variant_get(code, "$", "double") == 0))
        & (text != "")
        & ~((t == "BOOLEAN") & ~F.try_variant_get(code, "$", "boolean"))
    )
    return valid, text


def listing_items(feed: DataFrame, with_code: bool = True) -> DataFrame:
    """Every item on the kept pages of each run, with (page, position); only those with a code, or only those without."""
    pages = _listing_pages(feed)
    cut = _cutoffs(pages)
    kept = pages.join(cut, "run_id").where(
        F.col("first_bad_page").isNull() | (F.col("page") < F.col("first_bad_page"))
    )
    exploded = kept.select("run_id", "page", F.posexplode("items").alias("position", "item"))
    valid, code = _goods_code(F.col("item"))
    valid = F.coalesce(valid, F.lit(False))
    return exploded.where(valid if with_code else ~valid).withColumn("exhibition_id", code)


def read_listing(feed: DataFrame, *extra: str) -> DataFrame:
    """One row per run and exhibition from the listing pages kept before the
    first failed or empty page; the first occurrence by (page, position) wins.

    `extra` may name `item`, the landed item itself."""
    items = listing_items(feed)
    first = Window.partitionBy("run_id", "exhibition_id").orderBy("page", "position")
    it = F.col("item")
    week = C.lenient_int(V.field(it, "weekRank"))
    region = V.text_or(V.field(it, "regionName"), None)
    return (
        items.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select(
            "run_id",
            "exhibition_id",
            "page",
            "position",
            V.text_or(V.field(it, "goodsName")).alias("title"),
            V.text_or(V.field(it, "venueName")).alias("venue"),
            F.nullif(region, F.lit("")).alias("location"),
            C.first_image(
                V.text_or(V.field(it, "imageUrl"), None), V.text_or(V.field(it, "posterImageUrl"), None)
            ).alias("image_url"),
            C.compact_date(V.text_or(V.field(it, "startDate"), None)).alias("start_date"),
            C.compact_date(V.text_or(V.field(it, "endDate"), None)).alias("end_date"),
            C.weekly_rank_label(week).alias("rank"),
            V.text_or(V.field(it, "ageLimit")).alias("age_limit"),
            V.text_or(V.field(it, "subCategoryName")).alias("category"),
            *extra,
        )
    )


def listing_cutoff(feed: DataFrame) -> DataFrame:
    """Per run: landed pages, the first bad page, pages kept and dropped and
    distinct exhibitions on the kept pages."""
    pages = _listing_pages(feed)
    cut = _cutoffs(pages)
    per_run = (
        pages.join(cut, "run_id")
        .groupBy("run_id", "first_bad_page")
        .agg(
            F.count_distinct("page").alias("pages"),
            F.count_distinct(
                F.when(F.col("first_bad_page").isNull() | (F.col("page") < F.col("first_bad_page")), F.col("page"))
            ).alias("kept_pages"),
        )
    )
    items = listing_items(feed).groupBy("run_id").agg(
        F.count_distinct("exhibition_id").alias("items_kept")
    )
    return per_run.join(items, "run_id", "left").select(
        "run_id",
        "pages",
        F.col("first_bad_page").cast("int").alias("first_bad_page"),
        "kept_pages",
        (F.col("pages") - F.col("kept_pages")).alias("dropped_pages"),
        F.coalesce("items_kept", F.lit(0)).cast("bigint").alias("items_kept"),
    )


# ---------------------------------------------------------------- summaries


def summary_payloads(feed: DataFrame) -> DataFrame:
    """Usable summary responses: run_id, exhibition_id and the data object `d`."""
    return _usable_objects(feed, L.object_payload).withColumnRenamed("key", "exhibition_id")


def read_summaries(feed: DataFrame, *extra: str) -> DataFrame:
    """Product summaries: texts, place code, dates, ranks and rank label,
    image, hours and notice split from the description template.

    `extra` may name `d`, the landed data object itself."""
    d = F.col("d")
    base = summary_payloads(feed).select(
        "run_id",
        "exhibition_id",
        V.text_or(V.field(d, "goodsName")).alias("title"),
        V.text_or(V.field(d, "placeName")).alias("venue"),
        V.text_or(V.field(d, "genreSubName")).alias("category"),
        V.text_or(V.field(d, "genreName")).alias("genre"),
        V.text_or(V.field(d, "placeCode")).alias("place_code"),
        V.text_or(V.field(d, "viewRateName")).alias("age_limit"),
        C.compact_date(V.text_or(V.field(d, "playStartDate"), None)).alias("start_date"),
        C.compact_date(V.text_or(V.field(d, "playEndDate"), None)).alias("end_date"),
        C.lenient_int(V.field(d, "dayRank")).alias("day_rank"),
        C.lenient_int(V.field(d, "weekRank")).alias("week_rank"),
        C.lenient_int(V.field(d, "monthRank")).alias("month_rank"),
        C.first_image(
            V.text_or(V.field(d, "goodsLargeImageUrl"), None), V.text_or(V.field(d, "goodsSmallImageUrl"), None)
        ).alias("image_url"),
        V.text_or(V.field(d, "playTime")).alias("_play_time"),
        V.text_or(V.field(d, "displayTemplate"), None).alias("_template"),
        *extra,
    ).withColumn("_lines", X.template_lines(F.col("_template")))
    t_hours, t_notice = X.split_lines(F.col("_lines"), F.col("_template"))
    play = F.col("_play_time")
    hours = F.when(play.isNotNull() & (play != ""), play).when(t_hours.isNotNull(), t_hours).otherwise(play)
    return base.select(
        "run_id",
        "exhibition_id",
        "title",
        "venue",
        "category",
        "genre",
        "place_code",
        "age_limit",
        "start_date",
        "end_date",
        "day_rank",
        "week_rank",
        "month_rank",
        C.rank_label("day_rank", "week_rank", "month_rank").alias("rank"),
        "image_url",
        hours.alias("hours"),
        t_notice.alias("notice"),
        F.lit(None).cast("string").alias("address"),
        *extra,
    )


# ---------------------------------------------------------------- places


def place_payloads(feed: DataFrame) -> DataFrame:
    """Usable place responses: run_id, key and the data object `d`."""
    return _usable_objects(feed, L.object_payload)


def read_places(feed: DataFrame) -> DataFrame:
    """Address and coordinates per run and place code."""
    d = F.col("d")
    return place_payloads(feed).select(
        "run_id",
        F.col("key").alias("place_code"),
        V.text_or(V.field(d, "placeAddress")).alias("address"),
        C.lenient_float(V.field(d, "latitude")).alias("latitude"),
        C.lenient_float(V.field(d, "longitude")).alias("longitude"),
    )


# ---------------------------------------------------------------- best prices


def read_best_prices(feed: DataFrame) -> DataFrame:
    """List price and discount per run, product and price grade: a repeated
    grade keeps its last value and its first position."""
    arrays = _usable_objects(feed, L.array_payload).select(
        "run_id",
        F.col("key").alias("exhibition_id"),
        F.posexplode(F.try_variant_get(F.col("d"), "$", "array<variant>")).alias("pos", "e"),
    )
    e = F.col("e")
    grade = V.text_or(V.field(e, "priceGrade"), None)
    grades = arrays.select(
        "run_id",
        "exhibition_id",
        "pos",
        grade.alias("price_grade"),
        V.number_or(V.field(e, "originPrice"), "int").alias("origin_price"),
        V.number_or(V.field(e, "discountRate"), "double").alias("discount_rate"),
    ).where(F.col("price_grade").isNotNull() & (F.col("price_grade") != "")
            & ~((V.variant_type(V.field(e, "priceGrade")) != "STRING")
                & (F.try_variant_get(V.field(e, "priceGrade"), "$", "double") == 0)))
    last = F.struct("origin_price", "discount_rate")
    return grades.groupBy("run_id", "exhibition_id", "price_grade").agg(
        F.max_by(last, "pos").alias("_last"),
        F.min("pos").cast("int").alias("first_pos"),
    ).select(
        "run_id",
        "exhibition_id",
        "price_grade",
        F.col("_last.origin_price").alias("origin_price"),
        F.col("_last.discount_rate").alias("discount_rate"),
        "first_pos",
    )


# ---------------------------------------------------------------- price tree

_ITEM_FIELDS = (
    "seatGrade",
    "priceGrade",
    "priceGradeName",
    "priceTypeCode",
    "salesPrice",
    "originPrice",
    "discountRate",
)
_ITEM_SCHEMA = ", ".join(f"{n} variant" for n in _ITEM_FIELDS)


# A JSON string whose text begins like an object or an array.
_TEXT_LIKE_JSON = r'"\s*(?:[\[{]|\\u00[57][bB])'


def _is_json_object(text) -> F.Column:
    return F.ltrim(text).startswith("{")


def _is_json_array(text) -> F.Column:
    return F.ltrim(text).startswith("[")


def _is_text(v) -> F.Column:
    return F.coalesce(V.variant_type(v) == "STRING", F.lit(False))


def _members(text) -> F.Column:
    """Entries of a JSON object as text, in body order.

    Spark gives a string without its quotes, so one that holds JSON would look like an object.  Where the
    text has such a string, the types are read too, and strings become NULL."""
    plain = F.from_json(text, "map<string,string>")
    typed = F.from_json(text, "map<string,variant>")
    checked = F.transform_values(plain, lambda k, v: F.when(~_is_text(F.element_at(typed, k)), v))
    return F.when(F.rlike(text, F.lit(_TEXT_LIKE_JSON)), checked).otherwise(plain)


def _elements(text) -> F.Column:
    """Elements of a JSON array as text; see `_members` for strings."""
    plain = F.from_json(text, "array<string>")
    typed = F.from_json(text, "array<variant>")
    checked = F.transform(plain, lambda v, i: F.when(~_is_text(F.get(typed, i)), v))
    return F.when(F.rlike(text, F.lit(_TEXT_LIKE_JSON)), checked).otherwise(plain)


def price_trees(feed: DataFrame) -> DataFrame:
    """The seat-grade map of each usable price response, in body order.

    The tree is parsed one level at a time into `map<string,string>` so
    that the vendor's key order (its display order) is kept and one odd
    branch cannot void the whole tree.
    """
    latest = L.latest_responses(feed).select(
        "run_id",
        F.col("key").alias("exhibition_id"),
        F.when(_is_json_object(F.col("body")), _members(F.col("body"))).alias("top"),
    )
    top = F.col("top")
    has_common = F.map_contains_key(top, F.lit("common"))
    message = F.from_json(F.element_at(top, F.lit("common")), "message string")["message"]
    data_text = F.element_at(top, F.lit("data"))
    inner = F.when(_is_json_object(data_text), _members(data_text))
    tree = F.when(has_common, F.when(message == "success", inner)).otherwise(top)
    return latest.select("run_id", "exhibition_id", tree.alias("tree")).where(
        F.col("tree").isNotNull() & (F.size("tree") > 0)
    )


def price_items(feed: DataFrame, *extra: str) -> DataFrame:
    """One row per price option in source order, with the raw item fields.

    `extra` may name `i`, the landed item's own fields."""
    grades = price_trees(feed).select(
        "run_id", "exhibition_id", F.posexplode("tree").alias("grade_pos", "seat_grade_name", "g")
    )
    types = grades.where(_is_json_object(F.col("g"))).select(
        "run_id",
        "exhibition_id",
        "grade_pos",
        "seat_grade_name",
        F.posexplode(_members(F.col("g"))).alias("type_pos", "price_type_name", "t"),
    )
    items = types.where(_is_json_array(F.col("t"))).select(
        "run_id",
        "exhibition_id",
        "grade_pos",
        "seat_grade_name",
        "type_pos",
        "price_type_name",
        F.posexplode(_elements(F.col("t"))).alias("item_pos", "i"),
    )
    parsed = items.where(_is_json_object(F.col("i"))).withColumn("i", F.from_json("i", _ITEM_SCHEMA))
    i = F.col("i")
    sales = i["salesPrice"]
    return parsed.where(sales.isNotNull() & ~F.is_variant_null(sales)).select(
        "run_id",
        "exhibition_id",
        F.col("grade_pos").cast("int").alias("grade_pos"),
        F.col("type_pos").cast("int").alias("type_pos"),
        F.col("item_pos").cast("int").alias("item_pos"),
        "seat_grade_name",
        "price_type_name",
        V.text_or(i["seatGrade"]).alias("seat_grade"),
        V.text_or(i["priceGrade"]).alias("price_grade"),
        V.text_or(i["priceGradeName"]).alias("price_grade_name"),
        V.text_or(i["priceTypeCode"]).alias("price_type_code"),
        F.try_variant_get(sales, "$", "int").alias("sales_price"),
        V.number_or(i["originPrice"], "int").alias("item_origin_price"),
        V.number_or(i["discountRate"], "double").alias("item_discount_rate"),
        V.text_or(i["priceGradeName"], None).alias("element_name"),
        *extra,
    )


FLATTENED_COLUMNS = (
    "run_id",
    "exhibition_id",
    "grade_pos",
    "type_pos",
    "item_pos",
    "seat_grade_name",
    "price_type_name",
    "seat_grade",
    "price_grade",
    "price_grade_name",
    "price_type_code",
    "sales_price",
    "item_origin_price",
    "item_discount_rate",
)


def flatten_prices(feed: DataFrame) -> DataFrame:
    """Seat grade → price type → items, one row per option in body order."""
    return price_items(feed).select(*FLATTENED_COLUMNS)


# ---------------------------------------------------------------- statistics

RATE_FIELDS = (
    ("age10_rate", "age10Rate"),
    ("age20_rate", "age20Rate"),
    ("age30_rate", "age30Rate"),
    ("age40_rate", "age40Rate"),
    ("age50_rate", "age50Rate"),
    ("male_rate", "maleRate"),
    ("female_rate", "femaleRate"),
)


def stats_payloads(feed: DataFrame) -> DataFrame:
    """Usable statistics responses: run_id, key and the data object `d`."""
    return _usable_objects(feed, L.stats_payload)


def read_booking_stats(feed: DataFrame) -> DataFrame:
    """Five age shares and two gender shares per run and product, with the
    whole payload as JSON text."""
    d = F.col("d")
    age_gender = V.field(d, "ageGender")
    return stats_payloads(feed).select(
        "run_id",
        F.col("key").alias("exhibition_id"),
        *[C.lenient_float(V.field(age_gender, src)).alias(dst) for dst, src in RATE_FIELDS],
        F.to_json(d).alias("stats_raw"),
    )
