"""Landed values that the warehouse can't store. The responses are made up, with errors on purpose."""

from __future__ import annotations

from conftest import envelope, response

from curato.operators.rejects import rejected_values
from curato.plans.batch import Feeds
from curato.schemas import FEEDS


def test_every_kind_of_value_is_held_against_its_column(feed):
    long_name = "가" * 501
    items = [
        {"goodsCode": "1", "goodsName": long_name, "startDate": "20261131", "endDate": 0},
        {"goodsCode": "", "goodsName": "no code"}, {"goodsName": "none"}, {"goodsCode": "1", "goodsName": "repeated", "startDate": "never"},
    ]
    summary = {"goodsName": "a", "dayRank": "3.7", "weekRank": 3_000_000_000, "monthRank": 0, "playStartDate": "2026.11.01", "playEndDate": ""}
    option = {"seatGrade": "s" * 21, "priceGrade": None, "salesPrice": "2147483648", "originPrice": "free", "discountRate": 1000}
    bodies = {
        "listing_pages": [("1", items)],
        "summary_feed": [("1", envelope(summary)), ("2", envelope({"weekRank": "99999999999", "dayRank": "", "monthRank": None}))],
        "place_feed": [("p", envelope({"placeAddress": "b", "latitude": "37.5f", "longitude": 1000})), ("q", envelope({"latitude": "0", "longitude": {}}))],
        "price_feed": [("1", {"grade": {"t" * 101: [option, option, {"salesPrice": 0, "discountRate": "12.345"}]}})],
        "best_price_feed": [("1", envelope([{"priceGrade": "1", "originPrice": "bad"}]))],
        "booking_stats_feed": [("1", envelope({"ageGender": {"age10Rate": "12%", "maleRate": 999.999, "femaleRate": 0}}))],
    }
    feeds = Feeds(**{name: feed([response("r", key, body) for key, body in bodies[name]]) for name in FEEDS})
    got = [tuple(r) for r in rejected_values(feeds).collect()]
    want = {
        ("listing_pages", "1", "title", long_name, "length"), ("listing_pages", "1", "start_date", "20261131", "unreadable"),
        ("listing_pages", None, "exhibition_id", "no code", "no key"), ("listing_pages", None, "exhibition_id", "none", "no key"),
        ("summary_feed", "1", "day_rank", "3.7", "unreadable"), ("summary_feed", "1", "week_rank", "3000000000", "range"),
        ("summary_feed", "1", "start_date", "2026.11.01", "unreadable"), ("summary_feed", "2", "week_rank", "99999999999", "range"),
        ("place_feed", "p", "latitude", "37.5f", "unreadable"), ("place_feed", "p", "longitude", "1000", "range"),
        ("place_feed", "q", "longitude", "{}", "unreadable"),
        ("price_feed", "1", "seat_grade", "s" * 21, "length"), ("price_feed", "1", "price_type_name", "t" * 101, "length"),
        ("price_feed", "1", "sales_price", "2147483648", "range"), ("price_feed", "1", "item_origin_price", "free", "unreadable"),
        ("price_feed", "1", "item_discount_rate", "1000", "range"),
        ("booking_stats_feed", "1", "age10_rate", "12%", "unreadable"), ("booking_stats_feed", "1", "male_rate", "999.999", "range"),
    }
    assert len(got) == len(want) and set(got) == {("r", *row) for row in want}
