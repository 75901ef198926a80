"""Price reconstruction at ingest, checked on hand-built options and
against a plain-Python evaluation of the same rules over a whole feed."""

from __future__ import annotations

import decimal
from collections import defaultdict

from conftest import envelope, response
from pyspark.sql import functions as F

from curato.operators import pricing
from curato.plans.batch import Feeds, price_lists, reconstructed_prices
from curato.sources import feeds as P


def _opt(grade, sales, origin=None, rate=None, name="성인"):
    item = {"seatGrade": "1", "priceGrade": grade, "priceGradeName": name, "priceTypeCode": "T", "salesPrice": sales}
    if origin is not None:
        item["originPrice"] = origin
    if rate is not None:
        item["discountRate"] = rate
    return item


def test_reconstruct_examples(feed):
    tree = {"R석": {"일반": [_opt("A", 10002), _opt("B", 8000), _opt("C", 5000, 0, 100), _opt("D", 0),
                          _opt("E", 9000, 12000, 25)]}}
    prices = feed([response("r1", "E1", envelope(tree))])
    best = feed([response("r1", "E1", envelope([
        {"priceGrade": "A", "originPrice": 0, "discountRate": 20},
        {"priceGrade": "Z", "originPrice": 0, "discountRate": 50},
    ]))])
    out = pricing.reconstruct_prices(P.flatten_prices(prices), P.read_best_prices(best))
    got = {r["price_grade"]: (r["origin_price"], r["discount_rate"]) for r in out.collect()}
    assert got["A"] == (12502, 20.0)       # 10002 / 0.8 = 12502.5, half to even
    assert got["B"] == (10000, 20.0)       # no rate of its own: the first positive best-price rate
    assert got["C"] == (None, 100.0)       # a rate of 100 gives no list price
    assert got["D"] == (0, 0.0)            # free options are not imputed
    assert got["E"] == (12000, 25.0)


def _brute_reconstruct(items, best):
    grades = {(b["run_id"], b["exhibition_id"], b["price_grade"]): b for b in best}
    fallback = {}
    for b in sorted(best, key=lambda b: b["first_pos"]):
        k = (b["run_id"], b["exhibition_id"])
        if k not in fallback and b["discount_rate"] is not None and b["discount_rate"] > 0:
            fallback[k] = b["discount_rate"]
    out = {}
    for i in items:
        b = grades.get((i["run_id"], i["exhibition_id"], i["price_grade"]))
        bo = b["origin_price"] if b else None
        br = b["discount_rate"] if b else None
        origin = bo if bo not in (None, 0) else i["item_origin_price"]
        rate = br if br not in (None, 0) else i["item_discount_rate"]
        f = fallback.get((i["run_id"], i["exhibition_id"]), 0.0)
        sales = i["sales_price"]
        if origin == 0 and sales is not None and sales > 0:
            if rate is not None and rate > 0:
                origin = round(sales / (1 - rate / 100)) if rate < 100 else None
            elif f > 0:
                origin = round(sales / (1 - f / 100)) if f < 100 else None
                rate = f
        key = (i["run_id"], i["exhibition_id"], i["grade_pos"], i["type_pos"], i["item_pos"])
        out[key] = (origin, rate)
    return out


def test_reconstruct_matches_plain_python_over_a_whole_feed(spark, data_root):
    feeds = Feeds.read(spark, str(data_root / "sf0.01"))
    items = P.flatten_prices(feeds.price_feed).collect()
    best = P.read_best_prices(feeds.best_price_feed).collect()
    expected = _brute_reconstruct(items, best)
    got = {
        (r["run_id"], r["exhibition_id"], r["grade_pos"], r["type_pos"], r["item_pos"]): (r["origin_price"], r["discount_rate"])
        for r in reconstructed_prices(feeds).collect()
    }
    assert got == expected


def test_price_list_order_and_empty_products(spark, data_root):
    feeds = Feeds.read(spark, str(data_root / "sf0.01"))
    rec = reconstructed_prices(feeds).collect()
    per = defaultdict(list)
    for r in rec:
        per[(r["run_id"], r["exhibition_id"])].append(r)
    lists = {(r["run_id"], r["exhibition_id"]): r["prices_raw"] for r in price_lists(feeds).collect()}
    products = {(r["run_id"], r["key"]) for r in feeds.price_feed.select("run_id", "key").distinct().collect()}
    assert set(lists) == products
    for key, plist in lists.items():
        opts = sorted(per.get(key, []), key=lambda r: (r["grade_pos"], r["type_pos"], r["item_pos"]))
        if not opts:
            assert plist is None
            continue
        assert [(e["price"], e["type"], e["seat_grade"], e["origin_price"]) for e in plist] == [
            (o["sales_price"], o["price_type_name"], o["seat_grade_name"], o["origin_price"]) for o in opts
        ]
        for e, o in zip(plist, opts):
            if o["discount_rate"] is None:
                assert e["discount_rate"] is None
            elif o["discount_rate"] < 1000:
                assert e["discount_rate"] == decimal.Decimal(str(o["discount_rate"])).quantize(decimal.Decimal("0.01"))


def test_staging_discount_columns(spark):
    rows = [("E1", "일반", 30000, 0, None), ("E1", "조기예매 할인", 24000, 30000, None),
            ("E1", "청소년할인", 8000, 0, decimal.Decimal("20.00")), ("E1", "일반", 0, 0, None)]
    df = spark.createDataFrame(rows, "exhibition_id string, price_type_name string, sales_price int, "
                                     "origin_price int, discount_rate decimal(5,2)")
    out = df.select(
        "price_type_name", "sales_price",
        pricing.is_discount(F.col("price_type_name")).alias("is_discount"),
        pricing.origin_price_calc(F.col("price_type_name"), F.col("sales_price"), F.col("origin_price"),
                                  F.col("discount_rate")).alias("origin_calc"),
    ).collect()
    flags = {(r["price_type_name"], r["sales_price"]): (r["is_discount"], r["origin_calc"]) for r in out}
    assert flags[("일반", 30000)][0] is False
    assert flags[("조기예매 할인", 24000)] == (True, 30000)
    assert flags[("청소년할인", 8000)] == (True, 10000)
