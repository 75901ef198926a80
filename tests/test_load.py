"""The daily load and the manifest-driven ingest on the smallest tables:
the report against counts worked out independently, a replayed run that
changes nothing, and a restarted stream that neither loses nor repeats a
run."""

from __future__ import annotations

import os
import shutil
import threading
import uuid
from collections import Counter

import pytest

from compare import norm
from pyspark.sql import functions as F

from curato.plans.batch import Feeds, build_batch
from curato.plans.load import EmptyBatchError, Warehouse, apply_batch
from curato.plans.monitor import complete_runs
from curato.schemas import FEEDS, PRICE_KEY, WAREHOUSE
from curato.session import new_workspace
from curato.sources import landed as L


def _first_run(spark, root):
    return complete_runs(L.read_manifest(spark, root)).where(F.col("apply_order") == 1).first().asDict()


def _snapshot(wh, spark):
    return {n: Counter(repr(norm(r)) for r in wh.read(spark, n).collect()) for n in WAREHOUSE}


def test_daily_load_report_and_replay(spark, data_root):
    root = str(data_root / "sf0.001")
    run = _first_run(spark, root)
    ws = new_workspace(spark, "test-load")
    stored = Warehouse.at(root)
    batch = build_batch(Feeds.read(spark, root, run["run_id"]))

    ex_ids = [r["exhibition_id"] for r in batch.exhibitions.collect()]
    priced = sum(1 for r in batch.exhibitions.collect() if r["prices_raw"] is not None)
    option_keys = {tuple(r[k] for k in PRICE_KEY) for r in batch.options.collect()}
    n_options = batch.options.count()
    n_stats = batch.stats.count()
    state = stored.tables(spark)
    state_rows = state["exhibition_state"].collect()
    stored_ids = {r["exhibition_id"] for r in state_rows}
    active_unseen = sum(1 for r in state_rows if r["is_active"] and r["exhibition_id"] not in set(ex_ids))
    kept_options = sum(1 for r in state["price_option_state"].collect()
                       if None in tuple(r[k] for k in PRICE_KEY) or tuple(r[k] for k in PRICE_KEY) not in option_keys)

    result = apply_batch(spark, stored, batch, run["as_of"], run["run_ts"], f"{ws}/v1")
    report = result.report.first().asDict()
    assert report["total"] == len(stored_ids | set(ex_ids))
    assert report["active"] == len(set(ex_ids)) == report["seen"]
    assert report["price_collected"] == priced
    assert report["deactivated"] == active_unseen
    assert report["prices"] == kept_options + n_options
    assert report["stats_records"] == state["audience_snapshots"].count() + n_stats
    assert report["history"] == state["rank_snapshots"].count() + len(ex_ids)

    before = _snapshot(result.warehouse, spark)
    again = apply_batch(spark, result.warehouse, batch, run["as_of"], run["run_ts"], f"{ws}/v2")
    assert _snapshot(again.warehouse, spark) == before
    assert again.report.first().asDict()["total"] == report["total"]


def test_ingest_restart_applies_each_run_once(spark, data_root, tmp_path):
    from curato.streaming.ingest import IngestState, start_ingest

    src = data_root / "sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in FEEDS:
        shutil.copy(src / f"{name}.parquet", landing / f"{name}.parquet")
    runs = complete_runs(L.read_manifest(spark, str(src))).where(F.col("apply_order") <= 3)
    manifest = L.read_manifest(spark, str(src)).join(runs.select("run_id"), "run_id", "left_semi")
    first_two = manifest.join(runs.where(F.col("apply_order") <= 2).select("run_id"), "run_id", "left_semi")
    first_two.coalesce(1).write.parquet(str(tmp_path / "m1"))
    part = next((tmp_path / "m1").glob("*.parquet"))
    shutil.copy(part, landing / "crawl_runs.parquet")

    state = IngestState(new_workspace(spark, f"test-ingest-{uuid.uuid4().hex[:6]}"))
    base = Warehouse.at(str(src))
    q = start_ingest(spark, str(landing), base, state)
    q.awaitTermination()
    assert q.exception() is None
    ledger = state.read_ledger(spark).collect()
    assert sorted(r["run_id"] for r in ledger) == sorted(r["run_id"] for r in first_two.select("run_id").distinct().collect())

    # a third run's manifest row lands; the restarted stream applies only that one
    manifest.join(first_two.select("run_id"), "run_id", "left_anti").coalesce(1).write.parquet(str(tmp_path / "m2"))
    part = next((tmp_path / "m2").glob("*.parquet"))
    shutil.copy(part, landing / "crawl_runs_more.parquet")
    q = start_ingest(spark, str(landing), base, state)
    q.awaitTermination()
    assert q.exception() is None
    ids = [r["run_id"] for r in state.read_ledger(spark).collect()]
    assert Counter(ids) == Counter({r["run_id"]: 1 for r in runs.collect()})


def test_empty_batch_is_refused_before_writing(spark, data_root):
    root = str(data_root / "sf0.001")
    run = _first_run(spark, root)
    ws = new_workspace(spark, "test-empty")
    wh = Warehouse.at(root)
    full = build_batch(Feeds.read(spark, root, run["run_id"]))
    empty = type(full)(full.exhibitions.limit(0), full.options.limit(0), full.stats.limit(0))
    before = _snapshot(wh, spark)
    with pytest.raises(EmptyBatchError):
        apply_batch(spark, wh, empty, run["as_of"], run["run_ts"], f"{ws}/v-empty")
    assert not os.path.exists(f"{ws}/v-empty".removeprefix("file:"))
    assert _snapshot(wh, spark) == before


def test_a_late_run_is_applied_in_its_place(spark, data_root):
    from curato.streaming.ingest import IngestState, apply_runs, last_report

    root = str(data_root / "sf0.001")
    manifest, base = L.read_manifest(spark, root), Warehouse.at(root)
    first, late, last = (r["run_id"] for r in complete_runs(manifest).orderBy("apply_order").limit(3).collect())
    states = []
    for waves in ([[first, late, last]], [[first, last], [late], [late]]):
        state = IngestState(new_workspace(spark, "test-late"))
        for wave in waves:
            apply_runs(spark, manifest.where(F.col("run_id").isin(wave)), root, base, state)
        row = state.last_applied(spark).first()
        assert row["run_id"] == last
        tables = _snapshot(Warehouse(row["paths"], row["days"]), spark)
        states.append((tables, last_report(spark, state).first().asDict()))
    assert state.read_ledger(spark).count() == 4
    assert states[0] == states[1]


def test_models_of_several_runs_are_built_at_the_same_time(spark, data_root, monkeypatch):
    from curato.streaming import ingest

    root = str(data_root / "sf0.001")
    manifest = L.read_manifest(spark, root)
    two = [r["run_id"] for r in complete_runs(manifest).orderBy("apply_order").limit(2).collect()]
    both, write = threading.Barrier(2, timeout=120), ingest.write_models

    def write_together(*args):
        both.wait()
        return write(*args)

    monkeypatch.setattr(ingest, "write_models", write_together)
    state = ingest.IngestState(new_workspace(spark, "test-together"))
    ingest.apply_runs(spark, manifest.where(F.col("run_id").isin(two)), root, Warehouse.at(root), state)
    ledger = state.read_ledger(spark).orderBy("sequence").collect()
    assert [(r["run_id"], r["status"]) for r in ledger] == [(run_id, "applied") for run_id in two]


def test_runs_recorded_out_of_order_are_applied_again():
    from curato.streaming.ingest import runs_to_apply

    def done(**sequences):
        return runs_to_apply([{"run_id": r} for r in "abc"], {r: {"sequence": n} for r, n in sequences.items()})

    assert [done(), done(a=0, c=1), done(a=0, b=2, c=1), done(a=0, b=2, c=3)] == [0, 1, 2, 3]
