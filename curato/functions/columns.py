"""Column expressions: dates, lenient numbers, links, rank labels, regions,
price bands, price-list statistics and top labels.

Every function maps Columns to a Column, so it stays inside whole-stage
code generation and runs wherever the DataFrame runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curato.functions.variants import is_numeric_type, variant_type

# Region dictionary, in priority order: each region with the keywords that
# tag it.  A region's own name is always one of its keywords.
REGIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("서울", ("서울", "종로", "중구", "용산", "강남", "서초", "송파", "마포", "영등포", "이태원")),
    ("경기", ("경기", "수원", "성남", "용인", "고양", "부천", "안양", "화성", "일산")),
    ("인천", ("인천",)),
    ("부산", ("부산",)),
    ("대구", ("대구",)),
    ("대전", ("대전",)),
    ("광주", ("광주",)),
    ("울산", ("울산",)),
    ("세종", ("세종",)),
    ("강원", ("강원", "춘천", "강릉")),
    ("충북", ("충북", "청주")),
    ("충남", ("충남", "천안", "태안")),
    ("전북", ("전북", "전주", "남원")),
    ("전남", ("전남", "여수", "순천")),
    ("경북", ("경북", "포항", "경주")),
    ("경남", ("경남", "창원", "김해")),
    ("제주", ("제주",)),
)

# Price bands of the price mart: (upper bound exclusive, label), then the
# label above the last bound and the label for an unknown price.
PRICE_BANDS: tuple[tuple[int, str], ...] = (
    (10000, "1만원 미만"),
    (20000, "1만~2만원"),
    (30000, "2만~3만원"),
    (50000, "3만~5만원"),
)
PRICE_BAND_TOP = "5만원 이상"
PRICE_BAND_UNKNOWN = "가격 미정"

# Labels of the five audience age shares and the two gender shares.
AGE_LABELS = ("10대", "20대", "30대", "40대", "50대")
MALE_LABEL = "남성"
FEMALE_LABEL = "여성"

# Marker of a discounted price type, and the label for an unknown region.
DISCOUNT_MARK = "할인"
OTHER_REGION = "기타"

# Text that is a whole number, and text that is any number.  Spark's own cast also
# takes type suffixes, as in "12d".
WHOLE_TEXT = r"\A[+-]?[0-9]+\z"
NUMBER_TEXT = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"

# Rank label parts: daily, weekly, monthly.
RANK_PARTS = ("일간", "주간", "월간")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c) -> Column:
    """Exactly eight ASCII digits forming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def compact_datetime(c) -> Column:
    """Exactly twelve ASCII digits read as yyyyMMddHHmm, else NULL.

    The session's time zone plays no part, so minutes that its clock change skips are kept.
    """
    c = _col(c)
    parted = F.regexp_replace(c, r"(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:00")
    return F.when(c.rlike(r"\A(?!0000)[0-9]{12}\z"), parted.try_cast("timestamp_ntz"))


def lenient_int(v) -> Column:
    """A JSON scalar held as a variant, read as an integer the lenient way.

    A number other than 0 gives its integer part (3.7 gives 3, 0.5 gives 0),
    the number 0 gives NULL, a string of decimal digits (optionally signed)
    gives its value so "0" gives 0; anything else gives NULL.
    """
    v = _col(v)
    t = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == "STRING", F.when(text.rlike(WHOLE_TEXT), text.try_cast("int")))
        .when(
            is_numeric_type(t) & (F.try_variant_get(v, "$", "double") != 0),
            F.try_variant_get(v, "$", "int"),
        )
        .when((t == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"), F.lit(1))
    )


def lenient_float(v) -> Column:
    """A JSON scalar held as a variant, read as a double the lenient way.

    A number other than 0 gives itself, a non-empty string that parses as a
    number gives that number (so "0" gives 0), anything else gives NULL.
    """
    v = _col(v)
    t = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    num = F.try_variant_get(v, "$", "double")
    return (
        F.when(t == "STRING", F.when(text.rlike(NUMBER_TEXT), text.try_cast("double")))
        .when(is_numeric_type(t) & (num != 0), num)
        .when((t == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"), F.lit(1.0))
    )


def absolute_url(c) -> Column:
    """Empty gives NULL; a protocol-relative link gets an https: prefix."""
    c = _col(c)
    return F.when(c.startswith("//"), F.concat(F.lit("https:"), c)).otherwise(
        F.nullif(c, F.lit(""))
    )


def first_image(primary, fallback) -> Column:
    """The primary link if it is a non-empty string, else the fallback, made absolute."""
    primary, fallback = _col(primary), _col(fallback)
    picked = F.when(primary.isNotNull() & (primary != ""), primary).otherwise(fallback)
    return absolute_url(picked)


def detail_url(base: str, exhibition_id) -> Column:
    """The vendor's detail page of an exhibition."""
    return F.concat(F.lit(base.rstrip("/") + "/contents/"), _col(exhibition_id).cast("string"))


def rank_label(day, week, month) -> Column:
    """'일간 D위 / 주간 W위 / 월간 M위' over the non-NULL ranks; none gives NULL."""
    parts = [
        F.concat(F.lit(label + " "), _col(c).cast("string"), F.lit("위"))
        for label, c in zip(RANK_PARTS, (day, week, month))
    ]
    return F.nullif(F.concat_ws(" / ", *parts), F.lit(""))


def weekly_rank_label(week) -> Column:
    """The listing's label '주간 N위', only for a positive rank."""
    week = _col(week)
    return F.when(week > 0, F.concat(F.lit("주간 "), week.cast("string"), F.lit("위")))


def tag_region(c, regions: Sequence[tuple[str, Sequence[str]]] = REGIONS) -> Column:
    """The first region, in dictionary order, with any keyword as a substring."""
    c = _col(c)
    branches = None
    for region, keywords in regions:
        hit = None
        for kw in keywords:
            cond = F.contains(c, F.lit(kw))
            hit = cond if hit is None else (hit | cond)
        branches = (F.when(hit, F.lit(region)) if branches is None
                    else branches.when(hit, F.lit(region)))
    return branches


def region_or_other(c) -> Column:
    """A region label with NULL shown as the 'other' label."""
    return F.coalesce(_col(c), F.lit(OTHER_REGION))


def price_band(c) -> Column:
    """Band of a price in won; NULL gives the 'price not set' label."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(PRICE_BAND_UNKNOWN))
    for bound, label in PRICE_BANDS:
        expr = expr.when(c < bound, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BAND_TOP))


def paid_prices(prices_raw) -> Column:
    """The positive element prices of an embedded price list."""
    return F.transform(F.filter(_col(prices_raw), lambda x: x["price"] > 0), lambda x: x["price"])


def price_list_stats(prices_raw) -> tuple[Column, Column, Column]:
    """(min, max, count) of positive element prices; no paid element gives NULL, NULL, 0."""
    paid = paid_prices(prices_raw)
    return (
        F.array_min(paid),
        F.array_max(paid),
        F.when(paid.isNotNull(), F.size(paid)).otherwise(F.lit(0)),
    )


def has_discount(prices_raw) -> Column:
    """True when any element's type contains the discount marker; never NULL."""
    return F.coalesce(
        F.exists(_col(prices_raw), lambda x: F.contains(x["type"], F.lit(DISCOUNT_MARK))),
        F.lit(False),
    )


def top_label(values: Sequence, labels: Sequence[str]) -> Column:
    """Label of the largest value, NULL read as 0, ties to the earliest label."""
    shares = [F.coalesce(_col(v), F.lit(0)) for v in values]
    label = F.lit(labels[-1])
    largest = shares[-1]
    for share, own in zip(shares[-2::-1], labels[-2::-1]):
        label = F.when(share >= largest, F.lit(own)).otherwise(label)
        largest = F.greatest(share, largest)
    return label


def dominant_gender(male, female) -> Column:
    """'여성' only when the female share exceeds the male share (NULL as 0)."""
    m = F.coalesce(_col(male), F.lit(0))
    f = F.coalesce(_col(female), F.lit(0))
    return F.when(f > m, F.lit(FEMALE_LABEL)).otherwise(F.lit(MALE_LABEL))


def round_half_away(numerator, denominator) -> Column:
    """numerator / denominator rounded to a whole number, half away from zero.

    Exact integer arithmetic, so .5 ties never depend on floating point.
    NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    a = F.lit(2) * F.abs(n) + d
    b = F.lit(2) * d
    whole = ((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(d > 0, F.when(n < 0, -whole).otherwise(whole))
