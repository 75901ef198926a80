"""Streaming landing monitor: per-run, per-feed landing counts kept current
as responses arrive.

The six feed tables are read as file streams.  Each micro-batch is reduced
to row identities with their number of copies (partial aggregation, so a
hot key costs one row per batch) and written to an epoch-keyed folder; a
replayed epoch overwrites its own folder, so a restart from the checkpoint
neither loses nor double-counts rows.  The current counts are the batch
`feed_health` computation over the stored identities.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.plans.monitor import health_from_identities, row_identities
from curato.schemas import FEED_SCHEMA, FEEDS


def identities_path(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/identities"


def start_monitor(spark: SparkSession, landing_root: str, state_root: str, available_now: bool = True):
    """Start the monitor stream; returns the StreamingQuery."""
    streams = []
    for feed in FEEDS:
        s = (
            spark.readStream.schema(FEED_SCHEMA)
            .parquet(f"{landing_root}/{feed}*.parquet")
        )
        streams.append(s.withColumn("_feed", F.lit(feed)))
    rows = reduce(lambda a, b: a.unionByName(b), streams)
    out = identities_path(state_root)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        parts = [row_identities(batch.where(batch["_feed"] == f).drop("_feed"), f) for f in FEEDS]
        ids = reduce(lambda a, b: a.unionByName(b), parts)
        ids.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{state_root}/stream-checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_health(spark: SparkSession, state_root: str, manifest: DataFrame) -> DataFrame:
    """Landing counts over everything the monitor has seen so far."""
    ids = spark.read.parquet(identities_path(state_root)).drop("epoch")
    return health_from_identities(ids, manifest)
