"""Feed parsers over small hand-built landed responses, including the odd
shapes the vendor sends: retries, failed pages, strings for numbers,
missing and null fields."""

from __future__ import annotations

import datetime as dt
import json

from conftest import envelope, response

from curato.operators import pricing
from curato.sources import feeds as P
from curato.sources import landed as L


def item(code, name="전시", week=None, **extra):
    it = {"goodsCode": code, "goodsName": name, "venueName": "미술관", "regionName": "서울",
          "imageUrl": "//img/a.jpg", "posterImageUrl": "", "startDate": "20261101", "endDate": "20261231",
          "ageLimit": "전체관람가", "subCategoryName": "전시"}
    if week is not None:
        it["weekRank"] = week
    it.update(extra)
    return it


def by_id(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_read_listing_shapes_cutoff_and_first_occurrence(feed):
    rows = [
        response("r1", 1, [item("10000001", week=1), item("10000002", week="2")]),
        response("r1", 2, {"list": [item("10000002", week=3), item(10000003, week=2.7)]}),
        response("r1", 3, {"data": {"list": [item("10000004", week=0)]}}),
        response("r1", 4, {"list": [], "data": {"list": [item("10000005", imageUrl="", posterImageUrl="//p/b.jpg")]}}),
        # page 5 fails first and succeeds on retry, so it counts as good
        response("r1", 5, "<html>502</html>", ok=False),
        response("r1", 5, [item("", week=1), item(0), {"goodsName": "no code"}, item("10000006", regionName="",
                                                                                    startDate="20261131")],
                 minutes=5),
        # page 6 fails for good: it and every later page are ignored
        response("r1", 6, "<html>502</html>", ok=False),
        response("r1", 7, [item("10000099")]),
        response("r2", 1, {"list": []}),
        response("r2", 2, [item("20000001")]),
    ]
    out = by_id(P.read_listing(feed(rows)), "run_id", "exhibition_id")
    assert set(out) == {("r1", f"1000000{i}") for i in range(1, 7)}
    first = out[("r1", "10000002")]
    assert (first["page"], first["position"], first["rank"]) == (1, 1, "주간 2위")
    assert out[("r1", "10000003")]["rank"] == "주간 2위"
    assert out[("r1", "10000004")]["rank"] is None
    assert out[("r1", "10000001")]["image_url"] == "https://img/a.jpg"
    assert out[("r1", "10000005")]["image_url"] == "https://p/b.jpg"
    six = out[("r1", "10000006")]
    assert six["location"] is None and six["start_date"] is None
    assert six["end_date"] == dt.date(2026, 12, 31)
    assert (six["page"], six["position"]) == (5, 3)


def test_listing_cutoff_counts(feed):
    rows = [
        response("r1", 1, [item("10000001"), item("10000002")]),
        response("r1", 2, [item("10000002"), item("10000003")]),
        response("r1", 3, "not json at all"),
        response("r1", 4, [item("10000004")]),
        response("r2", 1, [item("20000001")]),
        response("r2", 3, [item("20000002")]),
    ]
    out = by_id(P.listing_cutoff(feed(rows)), "run_id")
    r1 = out["r1"]
    assert (r1["pages"], r1["first_bad_page"], r1["kept_pages"], r1["dropped_pages"], r1["items_kept"]) == (4, 3, 2, 2, 3)
    r2 = out["r2"]
    assert (r2["pages"], r2["first_bad_page"], r2["kept_pages"], r2["dropped_pages"], r2["items_kept"]) == (2, None, 2, 0, 2)


def test_latest_ok_response_wins(feed):
    rows = [
        response("r1", "A", envelope({"goodsName": "old"}), minutes=0),
        response("r1", "A", envelope({"goodsName": "new"}), minutes=9),
        response("r1", "A", "<html>500</html>", ok=False, minutes=20),
        response("r1", "B", "<html>500</html>", ok=False),
    ]
    latest = by_id(L.latest_responses(feed(rows)), "key")
    assert json.loads(latest["A"]["body"])["data"]["goodsName"] == "new"
    assert latest["A"]["has_ok_row"] is True
    assert latest["B"]["body"] is None and latest["B"]["has_ok_row"] is False


def test_read_summaries_fields(feed):
    template = "[전시개요]<br>관람시간 : 10:00 ~ 18:00<br/>입장 마감 17:30<BR>주차 불가 &amp; 유의"
    good = {"goodsCode": "30000001", "goodsName": "[얼리버드] 빛의 전시", "placeName": "아트홀",
            "placeCode": "25000001", "genreName": "전시", "genreSubName": "미디어아트",
            "viewRateName": "전체", "playTime": "", "playStartDate": "20261101", "playEndDate": "2026.12.31",
            "goodsLargeImageUrl": "", "goodsSmallImageUrl": "//img/s.jpg",
            "dayRank": "3", "weekRank": 0, "monthRank": None, "displayTemplate": template}
    rows = [
        response("r1", "30000001", envelope(good)),
        response("r1", "30000002", envelope({})),
        response("r1", "30000003", envelope({"goodsName": "x"}, message="SUCCESS")),
        response("r1", "30000004", envelope({"goodsName": "y", "playTime": "11:00~19:00", "placeName": None})),
    ]
    out = by_id(P.read_summaries(feed(rows)), "exhibition_id")
    assert set(out) == {"30000001", "30000004"}
    s = out["30000001"]
    assert s["title"] == "[얼리버드] 빛의 전시" and s["place_code"] == "25000001"
    assert s["start_date"] == dt.date(2026, 11, 1) and s["end_date"] is None
    assert (s["day_rank"], s["week_rank"], s["month_rank"], s["rank"]) == (3, None, None, "일간 3위")
    assert s["image_url"] == "https://img/s.jpg"
    assert s["hours"] is not None and "10:00" in s["hours"]
    assert s["address"] is None
    t = out["30000004"]
    assert t["hours"] == "11:00~19:00" and t["venue"] is None and t["category"] == ""


def test_read_places_lenient_coordinates(feed):
    rows = [
        response("r1", "P1", envelope({"placeAddress": "부산광역시 중구 1", "latitude": 35.1, "longitude": "129.03"})),
        response("r1", "P2", envelope({"placeAddress": "", "latitude": 0, "longitude": "abc"})),
        response("r1", "P3", envelope({"latitude": "0"})),
        response("r1", "P4", envelope(None)),
        response("r1", "P1", envelope({"placeAddress": "부산광역시 중구 1", "latitude": 35.1, "longitude": "129.03"})),
    ]
    out = by_id(P.read_places(feed(rows)), "place_code")
    assert set(out) == {"P1", "P2", "P3"}
    assert (out["P1"]["latitude"], out["P1"]["longitude"]) == (35.1, 129.03)
    assert (out["P2"]["address"], out["P2"]["latitude"], out["P2"]["longitude"]) == ("", None, None)
    assert (out["P3"]["address"], out["P3"]["latitude"], out["P3"]["longitude"]) == ("", 0.0, None)


def test_best_prices_last_value_first_position(feed):
    data = [{"priceGrade": "A", "originPrice": 20000, "discountRate": 10},
            {"priceGrade": "B", "originPrice": 30000, "discountRate": 30},
            {"priceGrade": "A", "originPrice": 21000, "discountRate": 15},
            {"priceGrade": "", "originPrice": 1, "discountRate": 99},
            {"priceGrade": "C", "discountRate": None}]
    rows = [response("r1", "E1", envelope(data)), response("r1", "E2", envelope({"priceGrade": "A"})),
            response("r1", "E3", envelope([{"priceGrade": "A", "discountRate": 0}]))]
    out = by_id(P.read_best_prices(feed(rows)), "exhibition_id", "price_grade")
    assert set(out) == {("E1", "A"), ("E1", "B"), ("E1", "C"), ("E3", "A")}
    a = out[("E1", "A")]
    assert (a["origin_price"], a["discount_rate"], a["first_pos"]) == (21000, 15.0, 0)
    c = out[("E1", "C")]
    assert (c["origin_price"], c["discount_rate"], c["first_pos"]) == (0, None, 4)
    landed = feed(rows)
    products = landed.select("run_id", landed.key.alias("exhibition_id")).distinct()
    f = pricing.fallback_discount(P.read_best_prices(landed), products)
    rates = {r["exhibition_id"]: r["fallback_rate"] for r in f.collect()}
    assert rates == {"E1": 15.0, "E2": 0.0, "E3": 0.0}


def test_flatten_prices_source_order_and_skips(feed):
    tree = {
        "R석": {"일반": [{"seatGrade": "1", "priceGrade": "A", "priceGradeName": "성인", "priceTypeCode": "G",
                         "salesPrice": 50000, "originPrice": 50000, "discountRate": 0},
                        {"seatGrade": "1", "priceGrade": "B", "priceGradeName": "청소년", "salesPrice": None}],
               "할인": None,
               "조기예매 할인": [{"seatGrade": "1", "priceGrade": "C", "priceTypeCode": None, "salesPrice": 40000}]},
        "S석": "매진",
        "A석": {"일반": [{"seatGrade": "3", "priceGrade": "A", "salesPrice": 0, "originPrice": None}]},
    }
    rows = [response("r1", "E1", tree), response("r1", "E2", envelope(tree)),
            response("r1", "E3", envelope(tree, message="fail")), response("r1", "E4", {})]
    out = P.flatten_prices(feed(rows)).collect()
    assert {r["exhibition_id"] for r in out} == {"E1", "E2"}
    e1 = sorted((r for r in out if r["exhibition_id"] == "E1"), key=lambda r: (r["grade_pos"], r["type_pos"], r["item_pos"]))
    assert [(r["grade_pos"], r["type_pos"], r["item_pos"]) for r in e1] == [(0, 0, 0), (0, 2, 0), (2, 0, 0)]
    assert [r["seat_grade_name"] for r in e1] == ["R석", "R석", "A석"]
    second = e1[1]
    assert (second["price_type_name"], second["price_type_code"], second["price_grade_name"]) == ("조기예매 할인", None, "")
    assert (second["item_origin_price"], second["item_discount_rate"]) == (0, 0.0)
    free = e1[2]
    assert (free["sales_price"], free["item_origin_price"]) == (0, None)


def test_booking_stats_object_or_text(feed):
    stats = {"ageGender": {"age10Rate": "12.5", "age20Rate": 40, "age30Rate": 0, "age40Rate": "0",
                           "maleRate": 30.1, "femaleRate": "x"}, "bookingCount": 10}
    rows = [response("r1", "E1", envelope(stats)),
            response("r1", "E2", envelope(json.dumps(stats))),
            response("r1", "E3", envelope({"bookingCount": 3})),
            response("r1", "E4", envelope("")),
            response("r1", "E5", envelope({}))]
    out = by_id(P.read_booking_stats(feed(rows)), "exhibition_id")
    assert set(out) == {"E1", "E2", "E3"}
    for k in ("E1", "E2"):
        r = out[k]
        assert (r["age10_rate"], r["age20_rate"], r["age30_rate"], r["age40_rate"], r["age50_rate"]) == (
            12.5, 40.0, None, 0.0, None)
        assert (r["male_rate"], r["female_rate"]) == (30.1, None)
        assert json.loads(r["stats_raw"]) == stats
    assert all(out["E3"][c] is None for c in ("age10_rate", "male_rate", "female_rate"))


def test_unwrap_envelope_rules_per_feed(feed):
    from curato.plans.monitor import unwrap_envelope
    from curato.schemas import DETAIL_FEEDS

    cases = {
        "summary_feed": [("ok", envelope({"goodsName": "a"}), True), ("empty", envelope({}), False),
                         ("upper", envelope({"goodsName": "a"}, message="SUCCESS"), False),
                         ("html", "<html>oops</html>", False), ("nulldata", envelope(None), False)],
        "place_feed": [("ok", envelope({"placeAddress": "x"}), True), ("list", envelope([1]), True),
                       ("blank", envelope(""), False)],
        "price_feed": [("bare", {"R석": {}}, True), ("bare-empty", {}, False),
                       ("wrapped", envelope({"R석": {}}), True), ("failed", envelope({"R석": {}}, message="fail"), False)],
        "best_price_feed": [("empty-array", envelope([]), True), ("object", envelope({"priceGrade": "A"}), False)],
        "booking_stats_feed": [("text", envelope(json.dumps({"ageGender": {}})), True), ("empty-text", envelope(""), False),
                               ("object", envelope({"bookingCount": 1}), True)],
    }
    frames = {}
    for name in DETAIL_FEEDS:
        rows = [response("r1", key, body) for key, body, _ in cases[name]]
        rows.append(response("r1", "never-ok", "<html>502</html>", ok=False))
        frames[name] = feed(rows)
    out = {(r["feed"], r["key"]): (r["has_ok_row"], r["usable"]) for r in unwrap_envelope(frames).collect()}
    for name, items in cases.items():
        for key, _, usable in items:
            assert out[(name, key)] == (True, usable), (name, key)
        assert out[(name, "never-ok")] == (False, False)


def test_text_that_looks_like_json_is_no_branch_of_the_price_tree(feed):
    item = {"seatGrade": "1", "priceGrade": "2", "priceTypeCode": "3", "salesPrice": 100}
    text = json.dumps({"type": [item]})
    trees = {
        "tree": json.dumps(envelope(text)),
        "grade": {"grade": text, "good": {"type": [item]}},
        "list": {"grade": {"text": json.dumps([item]), "good": [item]}},
        "item": {"grade": {"type": [json.dumps(item), item]}},
        "escaped": '{"grade": "\\u007b\\"type\\": [{\\"salesPrice\\": 1}]}", "good": {"type": [{"salesPrice": 2}]}}',
    }
    got = P.flatten_prices(feed([response("r", key, body) for key, body in trees.items()])).collect()
    assert sorted((r["exhibition_id"], r["grade_pos"], r["type_pos"], r["item_pos"]) for r in got) == [
        ("escaped", 1, 0, 0), ("grade", 1, 0, 0), ("item", 0, 0, 1), ("list", 0, 1, 0)
    ]


def test_numbers_in_text_are_whole_texts(feed):
    values = {"37.5f": None, "12d": None, " 12 ": 12.0, "1e2": 100.0, "0": 0.0, "": None, "nan": None, ".5": 0.5, "5.": 5.0}
    rows = [response("r", i, envelope({"latitude": text})) for i, text in enumerate(values)]
    got = {int(r["place_code"]): r["latitude"] for r in P.read_places(feed(rows)).collect()}
    assert [got[i] for i in range(len(values))] == list(values.values())
    ranks = {" 12 ": None, "12": 12, "-3": -3, "3.7": None, "12\n": None, "99999999999": None}
    rows = [response("r", i, envelope({"dayRank": text})) for i, text in enumerate(ranks)]
    got = {int(r["exhibition_id"]): r["day_rank"] for r in P.read_summaries(feed(rows)).collect()}
    assert [got[i] for i in range(len(ranks))] == list(ranks.values())


def test_a_valid_page_without_items_ends_a_listing_and_anything_else_cuts_it(feed):
    page = [{"goodsCode": "1"}]
    runs = {
        "whole": ({1: page, 2: page}, None, False), "ended": ({1: page, 2: []}, 2, False), "failed": ({1: page, 2: None}, 2, True),
        "html": ({1: page, 2: "<html>"}, 2, True), "gap": ({1: page, 2: [], 10: page}, 2, True), "late end": ({1: page, 2: [], 3: []}, 2, True),
    }
    rows = [response(run, number, body, ok=body is not None) for run, (pages, *_) in runs.items() for number, body in pages.items()]
    got = {r["run_id"]: (r["first_bad_page"], r["is_cut"]) for r in P.listing_ends(feed(rows)).collect()}
    assert got == {run: want for run, (_, *want) in runs.items() for want in [tuple(want)]}
