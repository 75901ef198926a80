"""Column functions over small literal inputs, including the odd cases
the vendor's data carries (full-width brackets, U+3000 spaces, entities,
impossible dates, numbers sent as strings)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curato.functions import columns as C
from curato.functions import text as X
from curato.schemas import PRICE_LIST


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_title(spark):
    values = ["[얼리버드] 빛의 정원", "【서울】[특가] 전시", "전시 [앵콜]", "［북촌] 전시", "　[앵콜]　전시 ", None]
    assert one_column(spark, values, X.clean_title) == ["빛의 정원", "[특가] 전시", "전시 [앵콜]", "전시", "전시 ", None]


def test_clean_hours(spark):
    values = ["<b>관람시간</b> : 10:00 - 19:00 ※ 월요일 휴관", "※ 휴관", None, "운영 시간 : ▶ 11:00 ~ 20:00"]
    out = one_column(spark, values, X.clean_hours)
    assert out[:3] == ["10:00 19:00", "", None]
    assert out[3] == "11:00 ~ 20:00"


def test_clean_notice(spark):
    values = ["About｜Exhibition［주의］ 입장: 10시, 마감", "<p>About｜Exhibition</p>", None]
    assert one_column(spark, values, X.clean_notice) == ["입장  10시  마감", "About｜Exhibition", None]


def test_strip_html(spark):
    values = ["A&amp;B", "<p>x</p>&NBSP;y", "a <> b", None]
    assert one_column(spark, values, X.strip_html) == ["A B", " x &NBSP;y", "a <> b", None]


def test_split_template(spark):
    values = [
        "[전시개요]<br>관람시간 : 10:00 ~ 18:00<br/>입장 마감<br />17:30",
        "관람시간:",
        "관람시간",
        "a<BR>b",
        "",
        "관람시간 : 9시\n관람시간 10시\n기타",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    hours, notice = X.split_template(F.col("v"))
    out = [(r[0], r[1]) for r in df.orderBy("i").select(hours, notice).collect()]
    assert out[0] == ("10:00 ~ 18:00", "입장 마감\n17:30")
    assert out[1] == (":", None)
    assert out[2] == (None, "관람시간")
    assert out[3] == (None, "ab")
    assert out[4] == (None, None)
    assert out[5] == ("10시", "기타")


def test_tag_region(spark):
    values = ["부산광역시 중구", "충청북도 제천시", "경기도 광주시", "제주특별자치도", "", None, "광주광역시 서구"]
    assert one_column(spark, values, C.tag_region) == ["서울", None, "경기", "제주", None, None, "광주"]


def test_price_band_bounds(spark):
    values = [None, 9999, 10000, 19999, 20000, 30000, 49999, 50000]
    assert one_column(spark, values, C.price_band, "int") == [
        "가격 미정", "1만원 미만", "1만~2만원", "1만~2만원", "2만~3만원", "3만~5만원", "3만~5만원", "5만원 이상"]


def _price_lists(spark):
    e = lambda price, kind: (None, price, kind, "R석", None, None)
    rows = [
        (0, [e(0, "할인"), e(None, "일반")]),
        (1, [e(12000, "일반"), e(12000, "일반"), e(30000, "조기할인")]),
        (2, []),
        (3, None),
    ]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("p", PRICE_LIST)])
    return spark.createDataFrame(rows, schema).orderBy("i")


def test_price_list_stats_and_discount(spark):
    df = _price_lists(spark)
    pmin, pmax, n = C.price_list_stats("p")
    out = [tuple(r) for r in df.select(pmin, pmax, n, C.has_discount("p")).collect()]
    assert out == [(None, None, 0, True), (12000, 30000, 3, True), (None, None, 0, False), (None, None, 0, False)]


def test_rank_label(spark):
    df = spark.createDataFrame([(None, 2, 3), (0, None, None), (None, None, None), (1, 2, 3)], "d int, w int, m int")
    out = [r[0] for r in df.select(C.rank_label("d", "w", "m")).collect()]
    assert out == ["주간 2위 / 월간 3위", "일간 0위", None, "일간 1위 / 주간 2위 / 월간 3위"]


def test_compact_dates(spark):
    values = ["20261101", "20261131", "2026.11.01", "", " 20261101", None, "20240229"]
    assert one_column(spark, values, C.compact_date) == [
        dt.date(2026, 11, 1), None, None, None, None, None, dt.date(2024, 2, 29)]
    stamps = ["202611011030", "202611011060", "2026110110", None]
    assert one_column(spark, stamps, C.compact_datetime) == [dt.datetime(2026, 11, 1, 10, 30), None, None, None]


@pytest.mark.parametrize(
    "json_text, expected",
    [("3.7", 3), ("0.5", 0), ("0", None), ('"0"', 0), ('"12"', 12), ('"-4"', -4), ('""', None),
     ('"3.7"', None), ("null", None), ('"abc"', None)],
)
def test_lenient_int(spark, json_text, expected):
    df = spark.createDataFrame([(json_text,)], "j string")
    assert df.select(C.lenient_int(F.parse_json("j"))).first()[0] == expected


def test_images(spark):
    df = spark.createDataFrame([("", "//s.jpg"), ("http://a.jpg", "//s.jpg"), (None, ""), ("//L.jpg", None)],
                               "a string, b string")
    out = [r[0] for r in df.select(C.first_image(F.col("a"), F.col("b"))).collect()]
    assert out == ["https://s.jpg", "http://a.jpg", None, "https://L.jpg"]


def test_compact_datetime_ignores_the_session_time_zone(spark):
    stamps = ["202603080230", "202602300900", "202611012400", "000011011030", "202611011030\n", "202612312359"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips 02:00 to 03:00 on 2026-03-08
    try:
        got = one_column(spark, stamps, C.compact_datetime)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2026, 3, 8, 2, 30), None, None, None, None, dt.datetime(2026, 12, 31, 23, 59)]
