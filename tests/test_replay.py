"""Replaying runs in one pass against applying them one after another. The landed responses are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import envelope, response
from test_load import _snapshot

from curato.operators.maintain import conform
from curato.plans.batch import Feeds, build_batch
from curato.plans.load import EmptyBatchError, Warehouse, apply_batch
from curato.plans.monitor import complete_runs
from curato.plans.replay import judge_runs, replay_runs, run_effects
from curato.schemas import FEEDS, MANIFEST_SCHEMA, WAREHOUSE
from curato.session import new_workspace
from curato.sources import feeds as P
from curato.sources.landed import table_path

DAY = dt.datetime(2026, 11, 1, 6)
# Days of the runs; two runs share the third day.
DAYS = (0, 1, 2, 2, 3, 4)


@pytest.fixture
def landing(feed):
    """Six runs over a dozen exhibitions: the second is cut by a failed page, the fifth lists nothing."""
    rng = random.Random(5)
    rows = {name: [] for name in FEEDS}
    for i in range(len(DAYS)):
        run = f"run-{i}"
        ids = [] if i == 4 else rng.sample(range(12), 7)
        page = [{"goodsCode": str(n), "goodsName": f"{n} in {run}", "startDate": f"2026110{i + 1}"} for n in ids]
        rows["listing_pages"] += [response(run, 1, page[:4]), response(run, 2, page[4:]), response(run, 3, [])]
        if i == 1:
            rows["listing_pages"][-2] = response(run, 2, None, ok=False)
        for n in ids:
            place = {"placeCode": "p", "placeName": run}
            rows["summary_feed"].append(response(run, n, envelope(place | {"weekRank": n + 1})))
            code = {} if n % 3 else {"priceTypeCode": None}
            options = [{"seatGrade": "s", "priceGrade": str(g), "priceTypeCode": "t", "salesPrice": 100 * i + g} | code for g in rng.sample(range(4), 2)]
            rows["price_feed"].append(response(run, n, {"seat": {"type": options}}))
            rows["booking_stats_feed"].append(response(run, n, envelope({"ageGender": {"age10Rate": i + 1}})))
        rows["place_feed"].append(response(run, "p", envelope({"placeAddress": "서울", "latitude": 30 + i, "longitude": 127})))
    return Feeds(**{name: feed(found) for name, found in rows.items()})


@pytest.fixture
def stored(spark):
    """A stored warehouse with active, inactive and returning exhibitions, one of them never listed again."""
    ids = [("0", True), ("1", False), ("2", None), ("50", True), ("51", False)]
    rows = {
        "exhibition_state": spark.createDataFrame([(i, "old", a) for i, a in ids], "exhibition_id string, title string, is_active boolean"),
        "price_option_state": spark.createDataFrame(
            [(i, "s", "1", code, 7) for i, _ in ids for code in ("t", None)],
            "exhibition_id string, seat_grade string, price_grade string, price_type_code string, sales_price int"),
        "audience_snapshots": spark.createDataFrame(
            [(i, DAY.date() + dt.timedelta(d)) for i, _ in ids for d in (-1, 0, 2)], "exhibition_id string, snapshot_date date"),
    }
    rows["rank_snapshots"] = rows["audience_snapshots"]
    folder = new_workspace(spark, "test-replay")
    for name, df in rows.items():
        conform(df, WAREHOUSE[name]).write.parquet(table_path(folder, name))
    return Warehouse.at(folder)


def test_equals_loads_one_after_another(spark, landing, stored):
    clock = [DAY + dt.timedelta(days=day, minutes=i) for i, day in enumerate(DAYS)]
    manifest = spark.createDataFrame([(f"run-{i}", ts.date(), ts, ts) for i, ts in enumerate(clock)], MANIFEST_SCHEMA)
    batch = build_batch(landing).computed(spark)
    ids = batch.exhibitions.select("run_id", "exhibition_id")
    judged = judge_runs(complete_runs(manifest), P.listing_ends(landing.listing_pages), ids)
    assert [run["applied"] for run in judged] == [True, False, True, True, False, True]

    wanted, current = [], stored
    for i, ts in enumerate(clock):
        own = batch.of_run(f"run-{i}")
        listed = {r["exhibition_id"] for r in own.exhibitions.collect()}
        before = current.read(spark, "exhibition_state").collect()
        unseen = sum(1 for r in before if r["is_active"] and r["exhibition_id"] not in listed)
        if i != 1:
            try:
                current = apply_batch(spark, current, own, ts.date(), ts, new_workspace(spark, "test-loads")).warehouse
            except EmptyBatchError:
                assert i == 4
        after = current.read(spark, "exhibition_state").collect()
        first_bad = {1: 2, 4: 1}.get(i, 3)
        wanted.append((f"run-{i}", i + 1, first_bad, "refused" if i in (1, 4) else "applied", len(listed), unseen,
                       len(after), sum(1 for r in after if r["is_active"])))

    replayed = replay_runs(spark, stored, batch, judged, new_workspace(spark, "test-replayed"))
    assert _snapshot(replayed, spark) == _snapshot(current, spark)
    effects = run_effects(spark, stored.read(spark, "exhibition_state"), ids, judged)
    assert sorted(map(tuple, effects.collect())) == wanted


def test_refused_runs_leave_the_tables_alone(spark, stored):
    judged = [{"run_id": "r", "apply_order": 1, "first_bad_page": 1, "applied": False, "seen": 0}]
    assert replay_runs(spark, stored, None, judged, "unused") is stored
    ids = spark.createDataFrame([], "run_id string, exhibition_id string")
    assert list(map(tuple, run_effects(spark, stored.read(spark, "exhibition_state"), ids, judged).collect())) == [
        ("r", 1, 1, "refused", 0, 2, 5, 2)
    ]
