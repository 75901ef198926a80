"""Table maintenance: upserts, day snapshots, deactivation and purges,
checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from compare import norm
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.operators import maintain as M
from curato.plans.load import Warehouse
from curato.schemas import EXHIBITIONS, PRICE_KEY, WAREHOUSE

RUN_TS = dt.datetime(2026, 11, 1, 6, 0, 0)


def _exhibitions(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in EXHIBITIONS.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in EXHIBITIONS.fields))
    return spark.createDataFrame(full, EXHIBITIONS)


def test_upsert_exhibitions_keeps_coordinates_and_reactivates(spark):
    import decimal

    old = dt.datetime(2026, 10, 1)
    target = _exhibitions(spark, [
        {"exhibition_id": "1", "title": "a", "latitude": None, "longitude": decimal.Decimal("127.0000000"),
         "is_active": False, "crawled_at": old, "updated_at": old, "genre": "전시"},
        {"exhibition_id": "2", "title": "b", "is_active": True, "crawled_at": old, "updated_at": old},
    ])
    batch = _exhibitions(spark, [
        {"exhibition_id": "1", "title": "a2", "latitude": decimal.Decimal("37.5000000"),
         "longitude": decimal.Decimal("126.0000000"), "genre": None},
        {"exhibition_id": "3", "title": "c", "latitude": decimal.Decimal("35.1000000")},
    ])
    once = M.upsert_exhibitions(target, batch, RUN_TS, order_by=["updated_at"])
    twice = M.upsert_exhibitions(once, batch, RUN_TS, order_by=["updated_at"])
    out = {r["exhibition_id"]: r for r in once.collect()}
    assert set(out) == {"1", "2", "3"}
    one = out["1"]
    assert (one["title"], one["latitude"], one["longitude"], one["genre"]) == ("a2", None, decimal.Decimal("127.0000000"), None)
    assert (one["is_active"], one["crawled_at"], one["updated_at"]) == (True, RUN_TS, RUN_TS)
    assert out["2"]["updated_at"] == old and out["2"]["is_active"] is True
    assert out["3"]["latitude"] == decimal.Decimal("35.1000000")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    empty = M.upsert_exhibitions(target, batch.limit(0), RUN_TS, order_by=["updated_at"])
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, target.collect()))


def test_upserts_drop_missing_keys_and_let_the_last_row_win(spark):
    target = _exhibitions(spark, [{"exhibition_id": "1", "title": "old", "is_active": True}])
    days = [dt.datetime(2026, 10, d) for d in range(1, 5)]
    batch = _exhibitions(spark, [
        {"exhibition_id": key, "title": f"{key} {i}", "updated_at": day}
        for i, day in enumerate(days) for key in ("1", "2", None, "")
    ]).repartition(4)
    got = M.upsert_exhibitions(target, batch, RUN_TS, order_by=["updated_at"]).collect()
    assert {(r["exhibition_id"], r["title"]) for r in got} == {("1", "1 3"), ("2", "2 3")} and len(got) == 2

    counted = Observation("upsert")
    assert M.drop_missing_keys(batch, counted=counted).count() == 8 and counted.get["dropped"] == 8

    prices = spark.createDataFrame(
        [(key, "a", "b", None, n) for n, key in enumerate(("1", None, ""))],
        "exhibition_id string, seat_grade string, price_grade string, price_type_code string, sales_price int",
    ).withColumn("crawled_at", F.lit(RUN_TS))
    assert [r["exhibition_id"] for r in M.upsert_prices(prices.limit(0), prices, RUN_TS).collect()] == ["1"]
    day = prices.select("exhibition_id", F.lit(RUN_TS).cast("date").alias("snapshot_date"), "crawled_at")
    assert [r["exhibition_id"] for r in M.upsert_snapshots(day.limit(0), day, RUN_TS.date(), RUN_TS).collect()] == ["1"]


def test_conform_parses_json_text_and_sets_defaults(spark):
    rows = [("1", '[{"name": "a", "price": 5}]', None, "12.345"), ("2", "no json", False, "1000")]
    schema = T.StructType([f for f in EXHIBITIONS.fields if f.name in ("exhibition_id", "prices_raw", "is_active")]
                          + [T.StructField("rate", T.DecimalType(5, 2))])
    batch = spark.createDataFrame(rows, "exhibition_id string, prices_raw string, is_active boolean, rate string")
    one, two = M.conform(batch, schema, {"is_active": F.lit(True)}).orderBy("exhibition_id").collect()
    assert one["prices_raw"][0]["price"] == 5 and one["is_active"] is True and str(one["rate"]) == "12.35"
    assert two["prices_raw"] is None and two["is_active"] is False and two["rate"] is None


def _key(r):
    return tuple(r[k] for k in PRICE_KEY)


def test_upsert_prices_matches_plain_python(spark, data_root):
    prices = Warehouse.at(str(data_root / "odd")).read(spark, "price_option_state")
    cut = dt.datetime(2026, 10, 20)
    target = prices.where(F.col("crawled_at") < F.lit(cut))
    batch = prices.where(~(F.col("crawled_at") < F.lit(cut)) | F.col("crawled_at").isNull())
    t_rows, b_rows = target.collect(), batch.collect()

    latest = {}
    for r in b_rows:
        k = _key(r)
        if k not in latest or (r["crawled_at"] or dt.datetime.min) > (latest[k]["crawled_at"] or dt.datetime.min):
            latest[k] = r
    b_keys = {k for k in latest if None not in k}
    expected = [tuple(r) for r in t_rows if None in _key(r) or _key(r) not in b_keys]
    cols = target.columns
    expected += [tuple(RUN_TS if c == "crawled_at" else r[c] for c in cols) for r in latest.values()]

    got = M.upsert_prices(target, batch, RUN_TS)
    assert got.columns == cols
    got_rows = [tuple(r) for r in got.collect()]
    # ties on crawled_at between different rows may pick either row, so compare keys and counts
    assert Counter(map(lambda r: r[:1] + tuple(r[cols.index(k)] for k in PRICE_KEY[1:]), got_rows)) == Counter(
        map(lambda r: r[:1] + tuple(r[cols.index(k)] for k in PRICE_KEY[1:]), expected))
    batch_rows = [r for r in got_rows if r[cols.index("crawled_at")] == RUN_TS]
    full = [tuple(r[cols.index(k)] for k in PRICE_KEY) for r in batch_rows]
    assert len(full) == len(set(full))


def test_upsert_snapshots_touches_only_batch_ids(spark):
    day = dt.date(2026, 10, 31)
    schema = "exhibition_id string, rate int, snapshot_date date, crawled_at timestamp_ntz"
    stored = spark.createDataFrame([("1", 1, day, dt.datetime(2026, 10, 31, 6)), ("2", 2, day, dt.datetime(2026, 10, 31, 6))],
                                   schema)
    batch = spark.createDataFrame([("2", 20), ("3", 30)], "exhibition_id string, rate int")
    rerun = dt.datetime(2026, 10, 31, 7)
    out = {r["exhibition_id"]: (r["rate"], r["crawled_at"]) for r in M.upsert_snapshots(stored, batch, day, rerun).collect()}
    assert out == {"1": (1, dt.datetime(2026, 10, 31, 6)), "2": (20, rerun), "3": (30, rerun)}


def test_mark_inactive_and_counts(spark):
    old = dt.datetime(2026, 10, 1)
    target = _exhibitions(spark, [
        {"exhibition_id": "1", "title": "a", "is_active": True, "updated_at": old},
        {"exhibition_id": "2", "title": "b", "is_active": True, "updated_at": old},
        {"exhibition_id": "3", "title": "c", "is_active": False, "updated_at": old},
        {"exhibition_id": "4", "title": "d", "is_active": None, "updated_at": old},
    ])
    seen = spark.createDataFrame([("2",), ("2",), ("3",), ("9",)], "exhibition_id string")
    out = {r["exhibition_id"]: (r["is_active"], r["updated_at"]) for r in M.mark_inactive(target, seen, RUN_TS).collect()}
    assert out == {"1": (False, RUN_TS), "2": (True, old), "3": (False, old), "4": (None, old)}
    counts = M.deactivation_counts(target, seen).first()
    assert (counts["seen"], counts["deactivated"]) == (3, 1)


def test_cascade_delete_matches_plain_python(spark, data_root):
    tables = Warehouse.at(str(data_root / "odd")).tables(spark)
    ex = tables["exhibition_state"]
    ids = ex.where((F.col("is_active") == F.lit(False)) & (F.col("end_date") < F.lit(dt.date(2026, 9, 1))))
    gone = {r[0] for r in ids.select("exhibition_id").collect()}
    kept = M.cascade_delete(tables, ids)
    for name in WAREHOUSE:
        before = tables[name].collect()
        expected = Counter(repr(norm(r)) for r in before if r["exhibition_id"] not in gone)
        assert Counter(repr(norm(r)) for r in kept[name].collect()) == expected


def test_latest_per_key_null_parts_equal(spark):
    schema = "exhibition_id string, seat_grade string, price_grade string, price_type_code string, v int, crawled_at timestamp_ntz"
    rows = [("1", "S", "A", None, 1, dt.datetime(2026, 10, 1)), ("1", "S", "A", None, 2, dt.datetime(2026, 10, 2)),
            ("1", "S", "A", "G", 3, dt.datetime(2026, 10, 1)), ("1", None, None, None, 4, dt.datetime(2026, 10, 3)),
            ("1", None, None, None, 5, dt.datetime(2026, 10, 1))]
    df = spark.createDataFrame(rows, schema)
    out = sorted(r["v"] for r in M.latest_per_key(df, PRICE_KEY, ["crawled_at"]).collect())
    assert out == [2, 3, 4]
