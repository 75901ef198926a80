"""What changed from run to run: exhibitions' texts and dates, and prices; and coordinates found later on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.operators.dedup import keep_last
from curato.operators.spread import join_facts
from curato.schemas import EXHIBITIONS, PRICE_KEY
from curato.session import checkpoint_root

TRACED = ("title", "venue", "start_date", "end_date")


def exhibition_versions(batch: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per exhibition and run of equal values: when a title, venue or date changed, and for how long it held.

    `batch` has one row per run and exhibition.  A version starts where any value differs from the exhibition's
    row before, so a return to earlier values is a new version and a run without the exhibition changes nothing.
    """
    rows = batch.select("run_id", "exhibition_id", F.struct(*TRACED).alias("traced"))
    rows = rows.join(F.broadcast(runs.select("run_id", "apply_order")), "run_id")
    in_order = Window.partitionBy("exhibition_id").orderBy("apply_order")
    changed = F.coalesce(F.lag("traced").over(in_order) != F.col("traced"), F.lit(True))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumns({
        "version": F.sum("changed").over(in_order).cast("int"),
        "versions": F.sum("changed").over(Window.partitionBy("exhibition_id")),
    })
    return numbered.groupBy("exhibition_id", "version", "versions").agg(
        F.first("traced").alias("traced"),
        F.min_by("run_id", "apply_order").alias("first_run_id"),
        F.max_by("run_id", "apply_order").alias("last_run_id"),
        F.count("*").alias("runs"),
    ).select(
        "exhibition_id", "version", "traced.*", "first_run_id", "last_run_id", "runs",
        (F.col("version") == F.col("versions")).alias("is_latest"),
    )


def price_changes(options: DataFrame, runs: DataFrame) -> DataFrame:
    """Price options whose price differs from the one in the run just before.

    `options` are flattened prices.  Each key's runs are put in order once, and a price counts as the one before only
    if its run is the one before, so an option that either run lacks gives no row.
    """
    before = F.lag("run_id").over(Window.orderBy("apply_order"))
    order = F.broadcast(runs.select("run_id", "apply_order", before.alias("prev_run_id")))
    last = keep_last(options, ["run_id", *PRICE_KEY], ["grade_pos", "type_pos", "item_pos"])
    of_key = Window.partitionBy(*PRICE_KEY).orderBy("apply_order")
    rows = last.join(order, "run_id").select(
        "run_id", "prev_run_id", *PRICE_KEY, F.lag("sales_price").over(of_key).alias("prev_sales_price"), "sales_price",
        (F.lag("apply_order").over(of_key) == F.col("apply_order") - 1).alias("follows"),
    )
    return rows.where(F.col("follows") & (F.col("prev_sales_price") != F.col("sales_price"))).drop("follows")


def usable_coordinates(latitude, longitude) -> F.Column:
    """Neither missing nor 0, and on the globe."""
    return (latitude != 0) & (longitude != 0) & (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def repair_coordinates(stored: DataFrame, summaries: DataFrame, places: DataFrame, runs: DataFrame) -> DataFrame:
    """The exhibition table with missing coordinates taken from its places, and where each row's come from: source.

    An exhibition's place is the latest one that a summary names, and a place's coordinates are its latest usable
    ones; the two may come from different runs.  Repairing the result again changes nothing.
    """
    order = F.broadcast(runs.select("run_id", "apply_order"))
    codes = summaries.where(F.col("place_code") != "").join(order, "run_id")
    codes = codes.groupBy("exhibition_id").agg(F.max_by("place_code", "apply_order").alias("_code"))
    checkpoint_root(stored.sparkSession)
    codes = codes.checkpoint()
    point = F.struct(*[F.col(c).cast(EXHIBITIONS[c].dataType).alias(c) for c in ("latitude", "longitude")])
    found = places.where(usable_coordinates(F.col("latitude"), F.col("longitude"))).join(order, "run_id")
    found = found.groupBy(F.col("place_code").alias("_code")).agg(F.max_by(point, "apply_order").alias("_point"))

    whole = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rows = stored.join(codes, "exhibition_id", "left").withColumn("_code", F.when(~whole, F.col("_code")))
    # One venue may host a tenth of all exhibitions.
    rows = join_facts(rows, found, ["_code"], F.col("exhibition_id"), codes.groupBy("_code").agg(F.count("*").alias("rows")))
    mended = {c: F.coalesce(f"_point.{c}", c) for c in ("latitude", "longitude")}
    source = F.when(whole, "stored").when(F.col("_point").isNotNull(), "place").otherwise("none")
    return rows.select(*[mended.get(c, F.col(c)).alias(c) for c in stored.columns], source.alias("source"))
