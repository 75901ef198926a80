"""Replaying many runs at once, without those whose listing was cut short.

Loads applied one after another leave simple traces: a stored exhibition has the values of the last applied
run that listed it, and is active only if no run was applied since.  So the tables after any number of runs
follow from one pass over all their batches, instead of one rewrite of the tables for each run.

A run is refused, and changes nothing, if its batch is empty or its listing was cut: everything listed after
the cut would be deactivated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.operators import maintain as M
from curato.operators.dedup import any_null, keep_last
from curato.plans.batch import Batch
from curato.plans.load import Warehouse
from curato.schemas import EXHIBITIONS, PRICE_KEY, PRICE_OPTIONS, SNAPSHOT_KEY
from curato.sources.landed import table_path

RUN_COLUMNS = "run_id string, apply_order int, as_of date, run_ts timestamp_ntz, next_ts timestamp_ntz"


def judge_runs(runs: DataFrame, ends: DataFrame, batch_ids: DataFrame) -> list[dict]:
    """Every run of `runs` in apply order, with first_bad_page, seen and whether it is applied.

    `ends` says where listings ended, `batch_ids` has one row per run and exhibition.  There is one row per run,
    which doesn't grow with the data, so the driver holds them.  An applied run also gets the start of the
    applied one after it as next_ts."""
    seen = batch_ids.groupBy("run_id").agg(F.count("*").alias("seen"))
    rows = runs.join(ends, "run_id", "left").join(seen, "run_id", "left").orderBy("apply_order").collect()
    judged = [row.asDict() | {"seen": row["seen"] or 0, "next_ts": None} for row in rows]
    for run in judged:
        run["applied"] = run["seen"] > 0 and not run["is_cut"]
    applied = [run for run in judged if run["applied"]]
    for run, following in zip(applied, applied[1:]):
        run["next_ts"] = following["run_ts"]
    return judged


def _rows_of(runs: DataFrame, df: DataFrame) -> DataFrame:
    """Rows of the applied runs with their clock; `runs` has one row per run."""
    return df.join(F.broadcast(runs), "run_id")


def replay_exhibitions(stored: DataFrame, batch: DataFrame, applied: list[dict], runs: DataFrame) -> DataFrame:
    """The exhibition table after the applied runs."""
    rows = _rows_of(runs, batch)
    last = keep_last(rows, ["exhibition_id"], ["apply_order"]).withColumns({
        "is_active": F.col("next_ts").isNull(), "crawled_at": F.col("run_ts"), "updated_at": F.coalesce("next_ts", "run_ts"),
    })
    # Coordinates are written with a new exhibition only, so they are those of its first run.
    typed = {c: F.col(c).try_cast(EXHIBITIONS[c].dataType) for c in M.INSERT_ONLY}
    first = rows.groupBy("exhibition_id").agg(*[F.min_by(value, "apply_order").alias(c) for c, value in typed.items()])
    last = M.conform(last, EXHIBITIONS).drop(*M.INSERT_ONLY).join(first, "exhibition_id")

    merged = stored.alias("s").join(last.alias("b"), F.expr("s.exhibition_id = b.exhibition_id"), "full_outer")
    known, listed = F.col("s.exhibition_id").isNotNull(), F.col("b.exhibition_id").isNotNull()
    # The first applied run deactivates whatever no applied run has.
    dropped = ~listed & F.coalesce("s.is_active", F.lit(False))
    start = F.lit(applied[0]["run_ts"]).cast("timestamp_ntz")
    columns = {name: F.when(listed, F.col(f"b.{name}")).otherwise(F.col(f"s.{name}")) for name in EXHIBITIONS.names}
    columns |= {name: F.when(known, F.col(f"s.{name}")).otherwise(F.col(f"b.{name}")) for name in M.INSERT_ONLY}
    columns["is_active"] = F.when(dropped, F.lit(False)).otherwise(columns["is_active"])
    columns["updated_at"] = F.when(dropped, start).otherwise(columns["updated_at"])
    return merged.select(*[column.alias(name) for name, column in columns.items()])


def replay_prices(stored: DataFrame, options: DataFrame, runs: DataFrame) -> DataFrame:
    """The price options after the applied runs: the last row of each key, and all rows whose key has a NULL part."""
    rows = _rows_of(runs, options.drop("crawled_at")).withColumn("crawled_at", F.col("run_ts"))
    loose = any_null(PRICE_KEY)
    last = keep_last(rows.where(~loose), PRICE_KEY, ["apply_order"])
    kept = stored.join(last.select(*PRICE_KEY), list(PRICE_KEY), "left_anti").select(*PRICE_OPTIONS.names)
    return reduce(DataFrame.unionByName, [kept, *(M.conform(df, PRICE_OPTIONS) for df in (last, rows.where(loose)))])


def replay_days(stored: DataFrame, batch: DataFrame, runs: DataFrame) -> DataFrame:
    """A snapshot table after the applied runs; of a day's runs the last one with an exhibition counts."""
    rows = _rows_of(runs, batch).withColumn("snapshot_date", F.col("as_of")).withColumn("crawled_at", F.col("run_ts"))
    last = M.conform(keep_last(rows, SNAPSHOT_KEY, ["apply_order"]), stored.schema)
    return stored.join(last, list(SNAPSHOT_KEY), "left_anti").select(*stored.columns).unionByName(last)


def replay_runs(spark: SparkSession, warehouse: Warehouse, batch: Batch, judged: list[dict], folder: str) -> Warehouse:
    """The warehouse after the applied runs, written under `folder`, which must be new; stored files stay as they are."""
    applied = [run for run in judged if run["applied"]]
    if not applied:
        return warehouse
    names = [column.split()[0] for column in RUN_COLUMNS.split(", ")]
    runs = spark.createDataFrame([tuple(run[name] for name in names) for run in applied], RUN_COLUMNS)
    stored = warehouse.tables(spark)
    tables = {
        "exhibition_state": replay_exhibitions(stored["exhibition_state"], batch.exhibitions, applied, runs),
        "price_option_state": replay_prices(stored["price_option_state"], batch.options, runs),
        "audience_snapshots": replay_days(stored["audience_snapshots"], batch.stats, runs),
        "rank_snapshots": replay_days(stored["rank_snapshots"], batch.exhibitions, runs),
    }
    paths = {name: table_path(folder, name) for name in tables}
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: tables[name].write.parquet(paths[name]), tables))
    return Warehouse(paths)


def run_effects(spark: SparkSession, stored: DataFrame, batch_ids: DataFrame, judged: list[dict]) -> DataFrame:
    """One row per run: run_id, apply_order, first_bad_page, status, seen, unseen, total and active.

    After an applied run exactly its exhibitions are active, so what a run would deactivate is what the applied one
    before it has and it has not.  Active stored exhibitions count as a run before the first."""
    rows, before = [], None
    for run in judged:
        rows.append((run["run_id"], run["apply_order"], run["first_bad_page"], run["applied"], run["seen"], before))
        before = run["run_id"] if run["applied"] else before
    runs = spark.createDataFrame(
        rows, "run_id string, apply_order int, first_bad_page int, applied boolean, seen bigint, before string"
    )
    active = stored.where(F.coalesce("is_active", F.lit(False))).select(F.lit(None).cast("string").alias("before"), "exhibition_id")
    listed = batch_ids.select(F.col("run_id").alias("before"), "exhibition_id").union(active)
    had = listed.groupBy("before").agg(F.count("*").alias("had"))
    own = batch_ids.join(F.broadcast(runs.select("run_id", "before")), "run_id").alias("own")
    both = own.join(listed.alias("old"), F.expr("own.exhibition_id = old.exhibition_id and own.before <=> old.before"), "left_semi")
    both = both.groupBy("run_id").agg(F.count("*").alias("both"))
    # New exhibitions count from their first applied run on.
    new = batch_ids.join(F.broadcast(runs.where("applied").select("run_id", "apply_order")), "run_id")
    new = new.join(stored, "exhibition_id", "left_anti").groupBy("exhibition_id").agg(F.min("apply_order").alias("apply_order"))
    new = new.groupBy("apply_order").agg(F.count("*").alias("new"))
    so_far = Window.orderBy("apply_order")
    count = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("had", "both", "new")}
    return (
        runs.join(had, runs["before"].eqNullSafe(had["before"]), "left").drop("before")
        .join(both, "run_id", "left").join(new, "apply_order", "left")
        .select(
            "run_id", "apply_order", "first_bad_page", F.when(F.col("applied"), "applied").otherwise("refused").alias("status"), "seen",
            (count["had"] - count["both"]).alias("unseen"), (F.lit(stored.count()) + F.sum(count["new"]).over(so_far)).alias("total"),
            F.when(F.col("applied"), F.col("seen")).otherwise(count["had"]).alias("active"),
        )
    )
