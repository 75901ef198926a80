"""Changes from run to run and repaired coordinates, against plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from curato.operators import spread
from curato.plans import versions as VS


@pytest.fixture
def runs(spark):
    """Seven runs whose order isn't that of their names."""
    return spark.createDataFrame([(f"r{(i * 3) % 7}", i + 1) for i in range(7)], "run_id string, apply_order int")


def in_order(runs):
    return [r["run_id"] for r in runs.orderBy("apply_order").collect()]


def test_versions_follow_changes_of_any_value(spark, runs):
    rng, day = random.Random(1), dt.date(2026, 11, 1)
    values = [(t, v, d, None) for t in ("a", "A ", None) for v in ("x", "") for d in (day, None)]
    order = in_order(runs)
    rows = [(run, str(e), *rng.choice(values[: 2 + e % 9])) for e in range(60) for run in order if rng.random() < 0.7]
    want = []
    for e in {r[1] for r in rows}:
        own, versions = sorted((r for r in rows if r[1] == e), key=lambda r: order.index(r[0])), []
        for run, _, *value in own:
            if not versions or versions[-1][0] != value:
                versions.append((value, []))
            versions[-1][1].append(run)
        want += [(e, i, *value, found[0], found[-1], len(found), i == len(versions)) for i, (value, found) in enumerate(versions, 1)]
    rows.append(("unfinished", "1", "a", "x", None, None))
    batch = spark.createDataFrame(rows, "run_id string, exhibition_id string, title string, venue string, start_date date, end_date date")
    assert sorted(map(repr, map(tuple, VS.exhibition_versions(batch, runs).collect()))) == sorted(map(repr, want))


def test_price_changes_need_the_option_in_both_runs(spark, runs):
    rng, order = random.Random(2), in_order(runs)
    keys = [(str(e), "s", g, c) for e in range(12) for g in ("1", "", None) for c in ("t", None)]
    rows = [(run, *key, pos, 0, 0, rng.choice([0, 100, 200])) for run in order for key in keys for pos in (0, 1) if rng.random() < 0.5]
    price = {}
    for run, *key, pos, _, _, sales in rows:
        price[run, *key] = sales
    want = {
        (run, before, *key, price[before, *key], price[run, *key])
        for before, run in zip(order, order[1:]) for key in keys
        if (before, *key) in price and (run, *key) in price and price[before, *key] != price[run, *key]
    }
    rows.append(("unfinished", *keys[0], 0, 0, 0, 999))
    options = spark.createDataFrame(
        rows, "run_id string, exhibition_id string, seat_grade string, price_grade string, price_type_code string, "
        "grade_pos int, type_pos int, item_pos int, sales_price int").repartition(5)
    got = [tuple(r) for r in VS.price_changes(options, runs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_coordinates_come_from_the_latest_usable_place(spark, runs, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 2)
    first, second, *_ = in_order(runs)
    stored = spark.createDataFrame(
        [("whole", Decimal("1.5"), Decimal("2.5"), "a"), ("half", Decimal("1.5"), None, "b"), *((f"hot{i}", None, None, "c") for i in range(9)),
         ("moved", None, None, "d"), ("lost", None, None, "e"), ("no place", None, Decimal("3"), "f"), ("unfinished", None, None, "g")],
        "exhibition_id string, latitude decimal(10,7), longitude decimal(10,7), title string")
    codes = [(first, "whole", "p"), (second, "half", "p"), (first, "moved", "q"), (second, "moved", "p"), (first, "lost", "bad"),
             (second, "no place", ""), ("other", "unfinished", "p"), *((first, f"hot{i}", "p") for i in range(9)), (second, "hot1", "")]
    summaries = spark.createDataFrame(codes, "run_id string, exhibition_id string, place_code string")
    places = spark.createDataFrame(
        [(first, "p", 37.12345675, -127.00000005), (second, "p", 0.0, 127.0), (first, "q", 1.0, 1.0), (first, "bad", 91.0, 1.0),
         (second, "bad", 1.0, None), ("other", "p", 5.0, 5.0)], "run_id string, place_code string, latitude double, longitude double")
    repaired = VS.repair_coordinates(stored, summaries, places, runs)
    got = {r["exhibition_id"]: (r["latitude"], r["longitude"], r["source"]) for r in repaired.collect()}
    found = (Decimal("37.1234568"), Decimal("-127.0000001"), "place")
    none = (None, None, "none")
    assert got == {
        "whole": (Decimal("1.5"), Decimal("2.5"), "stored"), "half": found, "moved": found, "lost": none, "unfinished": none,
        "no place": (None, Decimal("3"), "none"), **{f"hot{i}": found for i in range(9)},
    }
    again = VS.repair_coordinates(repaired.drop("source"), summaries, places, runs)
    assert {r["exhibition_id"]: (r["latitude"], r["longitude"]) for r in again.collect()} == {e: point[:2] for e, point in got.items()}
    assert sorted(r["title"] for r in again.collect()) == sorted(r["title"] for r in stored.collect())
