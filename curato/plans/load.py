"""Applying a batch to the warehouse, and the run report.

The warehouse is four Parquet tables, and no load changes a stored file.  The
latest-state tables (exhibitions, price options) are written anew into the
run's own folder.  Of the snapshot tables only the run's day is written there,
merged with the rows already stored for it; all other days stay where they are.
A `Warehouse` names the folders that make up the current tables, so the tables
before a run can still be read after it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.operators import maintain as M
from curato.plans.batch import Batch
from curato.plans.reports import REPORT_COLUMNS, combine_rows, warehouse_counts
from curato.schemas import AUDIENCE, EXHIBITIONS, PRICE_OPTIONS, RANKS, WAREHOUSE
from curato.sources.landed import table_path

SNAPSHOT_TABLES = ("audience_snapshots", "rank_snapshots")


class EmptyBatchError(RuntimeError):
    """Raised when a run's batch holds no exhibitions: applying it would
    deactivate the whole catalogue."""


@dataclass
class Warehouse:
    """Locations of the four warehouse tables.

    `paths` has one folder per table.  `days` names, for each day of the snapshot
    tables that a load has written since, the folder whose rows take its place.
    """

    paths: dict[str, str] = field(default_factory=dict)
    days: dict[dt.date, str] = field(default_factory=dict)

    @classmethod
    def at(cls, root: str) -> "Warehouse":
        return cls({name: table_path(root, name) for name in WAREHOUSE})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = WAREHOUSE[name]
        stored = spark.read.schema(schema).parquet(self.paths[name]).select(*schema.fieldNames())
        if name not in SNAPSHOT_TABLES or not self.days:
            return stored
        replaced = F.coalesce(F.col("snapshot_date").isin(*self.days), F.lit(False))
        written = spark.read.schema(schema).parquet(*(table_path(folder, name) for folder in self.days.values()))
        return stored.where(~replaced).unionByName(written)

    def read_day(self, spark: SparkSession, name: str, day: dt.date) -> DataFrame:
        """One day of a snapshot table, without opening the folders of other days."""
        current = Warehouse(self.paths) if day not in self.days else Warehouse({name: table_path(self.days[day], name)})
        return current.read(spark, name).where(F.col("snapshot_date") == F.lit(day))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: self.read(spark, name) for name in WAREHOUSE}


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def exhibition_rows(batch_ex: DataFrame) -> DataFrame:
    """Batch exhibitions conformed to the exhibition table's types."""
    return M.conform(batch_ex, EXHIBITIONS)


def option_rows(options: DataFrame, run_ts) -> DataFrame:
    return M.conform(
        options.withColumn("crawled_at", _ts(run_ts)), PRICE_OPTIONS
    )


def stats_rows(stats: DataFrame) -> DataFrame:
    return M.conform(stats, AUDIENCE).drop("snapshot_date", "crawled_at")


def history_rows(batch_ex: DataFrame) -> DataFrame:
    return M.conform(batch_ex, RANKS).drop("snapshot_date", "crawled_at")


@dataclass
class LoadResult:
    warehouse: Warehouse
    counts: DataFrame

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The tables after the load."""
        return self.warehouse.tables(self.counts.sparkSession)

    @cached_property
    def report(self) -> DataFrame:
        """The warehouse's totals after the load, with the ids seen and deactivated; planned when first asked for."""
        return _with_counts(warehouse_counts(self.tables), self.counts)


def write_snapshot_day(
    spark: SparkSession, warehouse: Warehouse, name: str, batch: DataFrame, as_of: dt.date, run_ts, folder: str
) -> None:
    """Write the `as_of` day of a snapshot table, merged with the batch, under `folder`."""
    stored_day = warehouse.read_day(spark, name, as_of)
    M.upsert_snapshots(stored_day, batch, as_of, run_ts).write.parquet(table_path(folder, name))


def apply_batch(
    spark: SparkSession,
    warehouse: Warehouse,
    batch: Batch,
    as_of: dt.date,
    run_ts: dt.datetime,
    folder: str,
) -> LoadResult:
    """Upsert exhibitions, upsert price options, replace the run's day in
    statistics and history, deactivate unseen exhibitions, then report.

    Everything is written under `folder`, which must be new.
    Raises EmptyBatchError, before writing anything, for an empty batch.
    """
    # Only the ids are asked for, so Spark leaves out the joins that enrich them.
    if batch.exhibitions.select("exhibition_id").distinct().isEmpty():
        raise EmptyBatchError("the run's batch has no exhibitions; nothing is loaded")
    batch = batch.computed(spark)

    stored = warehouse.tables(spark)
    seen = batch.exhibitions.select("exhibition_id")
    counts = M.deactivation_counts(stored["exhibition_state"], seen)
    upserted = M.upsert_exhibitions(stored["exhibition_state"], exhibition_rows(batch.exhibitions), run_ts, order_by=[])
    new_prices = M.upsert_prices(stored["price_option_state"], option_rows(batch.options, run_ts), run_ts, order_by=[])
    latest = {"exhibition_state": M.mark_inactive(upserted, seen, run_ts), "price_option_state": new_prices}
    daily = {"audience_snapshots": stats_rows(batch.stats), "rank_snapshots": history_rows(batch.exhibitions)}
    # The four tables don't depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(WAREHOUSE)) as pool:
        writes = [pool.submit(df.write.parquet, table_path(folder, name)) for name, df in latest.items()]
        writes += [
            pool.submit(write_snapshot_day, spark, warehouse, name, rows, as_of, run_ts, folder)
            for name, rows in daily.items()
        ]
    for write in writes:
        write.result()

    out = Warehouse(
        {**warehouse.paths, **{name: table_path(folder, name) for name in latest}}, {**warehouse.days, as_of: folder}
    )
    return LoadResult(out, counts)


def _with_counts(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """The one-row totals with the one-row seen/deactivated counts beside it."""
    return combine_rows([totals, counts], [*REPORT_COLUMNS, "seen", "deactivated"])
