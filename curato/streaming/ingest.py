"""Incremental ingest of complete runs, driven by the run manifest.

The manifest is read as a file stream.  Each micro-batch brings manifest
rows; runs are applied one at a time in the order of their start: the batch
built from the landed feeds is loaded into the warehouse and the models are
republished.  Every applied run is recorded in a ledger with the folders of
the warehouse after it, so a restart (or a replayed micro-batch) neither loses
nor repeats a run.  When a run completes late, the ingest goes back to the
warehouse before it and applies the later runs again, in order.

Batches of all runs to apply are built in one distributed pass over the feeds
(every parser is keyed by run_id) and stored by run, so that applying a run
reads only its own part.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.plans.batch import Batch, Feeds, build_batch, reconstructed_prices
from curato.plans.load import EmptyBatchError, LoadResult, Warehouse, apply_batch
from curato.plans.monitor import complete_runs
from curato.plans.publish import show_models, write_models
from curato.plans.reports import REPORT_COLUMNS
from curato.schemas import MANIFEST_SCHEMA

log = logging.getLogger("curato.ingest")

# Runs whose models are built at the same time, while the next run is loaded.
RUNS_AT_ONCE = 3

REPORT = (*REPORT_COLUMNS, "seen", "deactivated")
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("paths", T.MapType(T.StringType(), T.StringType())),
        T.StructField("days", T.MapType(T.DateType(), T.StringType())),
        *[T.StructField(name, T.LongType()) for name in REPORT],
    ]
)


@dataclass
class IngestState:
    """Where the ingest keeps its warehouse versions, ledger and models."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/stream-checkpoint"

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        """The recorded runs; none only where no ledger exists yet. Other read errors are raised."""
        try:
            return spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], LEDGER_SCHEMA)

    def last_applied(self, spark: SparkSession) -> DataFrame:
        """The ledger row of the run applied last, which is the latest one once the ingest is done."""
        applied = self.read_ledger(spark).where(F.col("status") == "applied")
        return applied.orderBy(F.col("sequence").desc()).limit(1)


def runs_to_apply(known: list[dict], ledger: dict[str, dict]) -> int:
    """How many of the `known` runs, in order, need nothing done.

    Everything after them is applied, starting with the first run that isn't recorded or was
    recorded before one that precedes it.
    """
    newest = -1
    for place, run in enumerate(known):
        recorded = ledger.get(run["run_id"])
        if recorded is None or recorded["sequence"] < newest:
            return place
        newest = recorded["sequence"]
    return len(known)


def _stored_by_run(spark: SparkSession, batch: Batch, folder: str) -> Batch:
    """The batches of several runs written by run, so that reading one run skips the others."""

    def store(name: str) -> DataFrame:
        df = getattr(batch, name)
        df.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(3) as pool:
        return Batch(*pool.map(store, ("exhibitions", "options", "stats")), True)


def apply_runs(
    spark: SparkSession, manifest_rows: DataFrame, landing_root: str, base: Warehouse, state: IngestState
) -> None:
    """Apply the complete runs in `manifest_rows` that the ledger lacks, and again those after them.

    Manifest and ledger have a row or two per run and don't grow with the data, so the driver reads them.
    """
    rows = sorted((r.asDict() for r in state.read_ledger(spark).collect()), key=lambda r: r["sequence"])
    ledger = {r["run_id"]: r for r in rows}
    complete = {r["run_id"]: r.asDict() for r in complete_runs(manifest_rows).collect()}
    known = sorted({**complete, **ledger}.values(), key=lambda r: (r["run_ts"] or dt.datetime.max, r["run_id"]))
    done = runs_to_apply(known, ledger)
    todo = known[done:]
    if not todo:
        return
    before = ledger[known[done - 1]["run_id"]] if done else None
    warehouse = Warehouse(before["paths"], before["days"]) if before else base

    ids = F.broadcast(spark.createDataFrame([(r["run_id"],) for r in todo], "run_id string"))
    feeds = Feeds(**{
        name: feed.join(ids, "run_id", "left_semi") for name, feed in vars(Feeds.read(spark, landing_root)).items()
    })
    # An attempt that breaks off leaves its folder behind; the next one takes new ones.
    work = f"{state.root}/{uuid.uuid4().hex[:12]}"
    # Exhibitions and price options both need the price trees, which are costly to parse.
    prices = reconstructed_prices(feeds)
    prices.write.parquet(f"{work}/prices")
    prices = spark.read.schema(prices.schema).parquet(f"{work}/prices")
    batches = _stored_by_run(spark, build_batch(feeds, reconstructed=prices), f"{work}/batches")

    def build(entry: dict, loaded: LoadResult, folder: str) -> dict[str, DataFrame]:
        """Complete a run's ledger entry with its report and build the models after it."""
        models = write_models(spark, loaded.tables, entry["as_of"], f"{folder}/models")
        entry |= loaded.report.first().asDict()
        return models

    def finish(entry: dict, models: Future | None, before: Future | None) -> None:
        """Publish the models after a run and record it, unless an earlier run failed."""
        if before:
            before.result()
        if models:
            show_models(models.result())
        spark.createDataFrame([entry], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(state.ledger)
        log.info("%s %s", entry["status"], entry["run_id"])

    # Runs are loaded one after another, and published and recorded in the same order.  The models after a run depend
    # on its own tables only, which later runs don't change, so those of several runs are built at the same time.
    finished: list[Future] = []
    with ThreadPoolExecutor(1) as publisher, ThreadPoolExecutor(RUNS_AT_ONCE) as builders:
        for sequence, run in enumerate(todo, rows[-1]["sequence"] + 1 if rows else 0):
            folder = f"{work}/{run['run_id']}"
            status, models = "applied", None
            try:
                own = batches.of_run(run["run_id"])
                result = apply_batch(spark, warehouse, own, run["as_of"], run["run_ts"], folder)
                warehouse = result.warehouse
            except EmptyBatchError:
                status = "refused"
            entry = {
                **dict.fromkeys(LEDGER_SCHEMA.names), **{k: run[k] for k in ("run_id", "as_of", "run_ts")},
                "sequence": sequence, "status": status, "paths": warehouse.paths, "days": warehouse.days,
            }
            if status == "applied":
                models = builders.submit(build, entry, result, folder)
            finished.append(publisher.submit(finish, entry, models, finished[-1] if finished else None))
            if len(finished) > RUNS_AT_ONCE:
                finished[-1 - RUNS_AT_ONCE].result()
        finished[-1].result()


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    base: Warehouse,
    state: IngestState,
    available_now: bool = True,
):
    """Start the manifest stream; returns the StreamingQuery."""
    manifest = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .parquet(f"{landing_root}/crawl_runs*.parquet")
    )

    def each_batch(rows: DataFrame, epoch: int) -> None:
        apply_runs(spark, rows, landing_root, base, state)

    writer = manifest.writeStream.foreachBatch(each_batch).option("checkpointLocation", state.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def last_report(spark: SparkSession, state: IngestState) -> DataFrame:
    """The report row of the last applied run."""
    return state.last_applied(spark).select(*REPORT)
