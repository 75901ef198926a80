"""The streaming landing monitor agrees with the batch landing counts,
also when responses arrive in two waves and the stream is restarted."""

from __future__ import annotations

import shutil
import uuid

import pyarrow.parquet as pq
from compare import rows_of_spark

from curato.plans.monitor import feed_health
from curato.schemas import FEEDS
from curato.session import new_workspace
from curato.sources import landed as L
from curato.streaming.monitor import current_health, start_monitor


def test_monitor_restart_matches_batch_counts(spark, data_root, tmp_path):
    src = data_root / "sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(src / "crawl_runs.parquet", landing / "crawl_runs.parquet")
    later = {}
    for name in FEEDS:
        table = pq.read_table(src / f"{name}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), landing / f"{name}.parquet")
        later[name] = table.slice(half)

    state = new_workspace(spark, f"test-monitor-{uuid.uuid4().hex[:6]}")
    q = start_monitor(spark, str(landing), state)
    q.awaitTermination()
    assert q.exception() is None
    for name, rest in later.items():
        pq.write_table(rest, landing / f"{name}_second_wave.parquet")
    q = start_monitor(spark, str(landing), state)
    q.awaitTermination()
    assert q.exception() is None

    manifest = L.read_manifest(spark, str(src))
    streamed = current_health(spark, state, manifest)
    batch = feed_health({n: L.read_feed(spark, str(src), n) for n in FEEDS}, manifest)
    assert streamed.columns == batch.columns
    assert rows_of_spark(streamed) == rows_of_spark(batch)
