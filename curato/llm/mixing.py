"""Mixing sources to target weights, with repeated and left-out documents.

Every source gets a share of all words by its weight, but never more than
`MAX_REPEATS` times its own words; what it can't take goes to the others by their
weights.  A source's rate is its target over its size.  Each of its documents is
taken floor(rate) times, and once more with a probability equal to the rest of the
rate, drawn from a hash of the document, so that a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
SEED = 17


def word_count(text: Column | str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def draw(docs: DataFrame) -> Column:
    """A number from 0 up to 1 for each row of `docs`, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), docs["doc_id"], docs["text"]), 11)
    return bits / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Target and rate of each source from its size: source, source_size, target, rate.

    Weights go round by the order of the source names, null last.  Sharing out a source's excess
    until none is above its limit ends at one level of words per weight.  Ordered by the level at
    which a source reaches its limit, the level that remains after serving the sources before it
    rises up to the final one and falls afterwards, so the final one is the largest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limit = MAX_REPEATS * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    served = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    target = F.least(limit, F.col("weight") * F.max("level").over(everything))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
        .withColumn("level", (F.sum("source_size").over(everything) - served) / weight_left)
        .withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )


def copies(rate: Column, drawn: Column) -> Column:
    """How often a document is taken."""
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and copies.

    Null and empty texts have size 0; their copies add no words.  A null source is a source of its
    own.  Repeated rows of a document are all counted and share one decision.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count("text").alias("size"), draw(docs).alias("drawn")), "mixing-sizes"
    )
    targets = stored(
        source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mixing-targets"
    )
    return sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target", copies(F.col("rate"), F.col("drawn")).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus: rows of `docs`, each as often as its source's rate asks for."""
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    targets = stored(source_targets(sizes, weights), "mixing-targets")
    times = F.array_repeat(F.lit(0), copies(targets["rate"], draw(docs)))
    joined = docs.join(targets, docs["source"].eqNullSafe(targets["source"]))
    return joined.select(*(docs[c] for c in docs.columns), F.explode(times)).select(
        *(docs[c] for c in docs.columns)
    )
