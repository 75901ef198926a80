"""Toxic text, told by how well it compresses.

Two zstandard dictionaries are learned from labelled documents.  The toxic one holds stretches of toxic documents,
each around a word that is typical of them, after a common start of ordinary text.  In the ordinary one the typical
words are replaced by ordinary words of the same length, so that a window's neighbouring words compress alike with
both.  Every text is cut into windows of a few words, and each window is compressed with both.  The bytes that the
toxic dictionary saves are held against several thresholds, and a logistic model fitted on labelled documents turns
the number of windows over each into a probability.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.llm.language import remainder
from curato.llm.sampling import sampled
from curato.llm.storage import Rounds

#: The model is fitted on about this many labelled documents at most.
TRAIN_DOCS = 10_000
#: Ordinary text in both dictionaries, and stretches of toxic documents at the end of one: bytes.
SHARED_BYTES = 64_000
TOXIC_BYTES = 32_000
#: Ordinary text taken from one document, and the longest stretch, in characters.
EXCERPT = 500
#: Typical words at most, and ordinary words that can stand in for them.
TYPICAL_WORDS = 2_000
USUAL_WORDS = 12_000
STAND_INS = 50
#: Least log-likelihood ratio of a typical word.
TYPICAL = 25.0
STRETCH = r"(?:\S{1,32}\s*){1,8}"
#: Text without spaces is cut into windows as well.
WINDOW = re.compile(r"(?:\S{1,32}\s*){1,12}")
SAVED = np.array([1, 2, 3, 4, 5, 6, 8])
LIMIT = 0.3


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_DFAST, min_match=5, window_log=18, hash_log=17,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Measure:
    """Counts a text's windows by the bytes that the toxic dictionary saves."""

    def __init__(self, model: Model):
        self.ordinary, self.toxic = compressor(model.ordinary), compressor(model.toxic)

    def __call__(self, text: str | None) -> np.ndarray:
        """Logarithms of the number of windows over each threshold and of all windows, and a constant 1."""
        over, windows = np.zeros(SAVED[-1] + 1, np.int64), 0
        for match in WINDOW.finditer((text or "").lower()):
            window = match[0].encode("utf-8", "replace")
            saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
            over[min(max(saved, 0), SAVED[-1])] += 1
            windows += 1
        at_least = over[::-1].cumsum()[::-1]
        return np.concatenate([np.log1p(at_least[SAVED]), [np.log1p(windows), 1.0]])


def fit(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a unit penalty, by Newton's method."""
    weights = np.zeros(measures.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-measures @ weights))
        slope = (measures * (p * (1 - p))[:, None]).T @ measures + np.eye(len(weights))
        weights -= np.linalg.solve(slope, measures.T @ (p - toxic) + weights)
    return weights


def _measures(df: DataFrame, model: Model):
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measure(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Measure(shared.value)
        for texts in parts:
            yield pa.array([own(text.as_py()).tolist() for text in texts], pa.list_(pa.float64()))

    return measure


def _typical_words(words: DataFrame, toxic_docs: int, ordinary_docs: int) -> DataFrame:
    """Words used by a larger share of toxic than of ordinary documents, with their log-likelihood ratio."""
    a, b = F.col("toxic_docs"), F.col("ordinary_docs")

    def likelihood(k, n, p):
        return F.when(k > 0, k * F.log(p)).otherwise(0.0) + F.when(k < n, (n - k) * F.log(1 - p)).otherwise(0.0)

    p = (a + b) / (toxic_docs + ordinary_docs)
    own = likelihood(a, toxic_docs, a / toxic_docs) + likelihood(b, ordinary_docs, b / ordinary_docs)
    ratio = 2 * (own - likelihood(a, toxic_docs, p) - likelihood(b, ordinary_docs, p))
    return words.where(a / toxic_docs > b / ordinary_docs).select("word", ratio.alias("ratio")).where(F.col("ratio") > TYPICAL)


def _stretches(toxic: DataFrame, typical: DataFrame) -> DataFrame:
    """For each typical word the first stretch, in alphabetical order, that holds it."""
    stretches = toxic.select(F.explode(F.regexp_extract_all("text", F.lit(STRETCH), F.lit(0))).alias("stretch"))
    held = stretches.select("stretch", F.explode(F.split("stretch", r"\s+")).alias("word"))
    return held.join(F.broadcast(typical), "word").groupBy("word", "ratio").agg(F.min("stretch").alias("stretch"))


def _without(text: str, marked: set[str], usual: list[str]) -> str:
    """`text` with `usual` words of the same length in bytes in place of `marked` ones, each of them in turn."""
    by_length = defaultdict(list)
    for word in usual:
        if word not in marked:
            by_length[len(word.encode())].append(word)
    turns = {length: cycle(words[:STAND_INS]) for length, words in by_length.items()}

    def other(match: re.Match) -> str:
        if match[0] not in marked:
            return match[0]
        length = len(match[0].encode())
        return next(turns[length]) if length in turns else "-" * length

    return re.sub(r"\S+", other, text)


def learn(labelled: DataFrame) -> Model:
    """Learns from `labelled` (text, toxic: 0 or 1), which has a bounded number of rows.

    Without documents of both kinds, or without a word typical of toxic ones, the model has no weights.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").select(F.lower("text").alias("text"), "toxic")
    docs = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(docs) < 2:
        return Model(b"", b"", None)
    words = (
        known.select("toxic", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"))
        .where("word <> '' and length(word) <= 32")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("ordinary_docs"))
    )
    typical = _typical_words(words, docs[1], docs[0]).orderBy(F.desc("ratio"), "word").limit(TYPICAL_WORDS)
    stretches = [r["stretch"] for r in _stretches(known.where("toxic = 1"), typical).orderBy("ratio", F.desc("word")).collect()]
    if not stretches:
        return Model(b"", b"", None)
    marked = {r["word"] for r in typical.collect()}
    usual = [r["word"] for r in words.orderBy(F.desc("ordinary_docs"), "word").limit(USUAL_WORDS).collect()]
    middle = F.expr(f"substring(text, cast(length(text) / 2 as int) + 1, {EXCERPT})")
    excerpts = known.where("toxic = 0").select(F.xxhash64("text").alias("hash"), middle.alias("text"))
    excerpts = [r["text"] for r in excerpts.orderBy("hash", "text").limit(SHARED_BYTES // EXCERPT).collect()]
    shared = " ".join(w for text in excerpts for w in text.split() if w not in marked).encode()[:SHARED_BYTES]
    # The most typical words come last, where references to them are shortest.
    toxic = " ".join(stretches)
    ordinary = _without(toxic, marked, usual)
    model = Model(shared + ordinary.encode()[-TOXIC_BYTES:], shared + toxic.encode()[-TOXIC_BYTES:], None)
    rows = known.select("toxic", _measures(labelled, model)("text").alias("m")).toArrow()
    measures = np.array(rows["m"].to_pylist())
    return model._replace(weights=fit(measures, rows["toxic"].to_numpy().astype(float)))


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of `LIMIT` on).

    Learns from `labels` (doc_id, toxic) of documents outside the held-out fold, on a sample by hash where there
    are over `TRAIN_DOCS`.  A document labelled more than once counts as toxic if any label says so.  Null texts
    count as empty.  Where nothing can be learned every score is 0.  A null doc_id is neither held out nor learned from.
    """
    fold = remainder("doc_id", folds)
    marks = labels.where((fold != held_out) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.where(sampled(F.col("doc_id"), TRAIN_DOCS, marks.count()))
    rounds = Rounds(docs.sparkSession, "toxicity")
    model = learn(rounds.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))
    rounds.close()
    base = docs.select("doc_id", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"), "text")
    if model.weights is None:
        score = F.lit(0.0)
    else:
        terms = F.zip_with(_measures(docs, model)("text"), F.array(*map(F.lit, model.weights.tolist())), lambda m, w: m * w)
        score = 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)))
    scored = base.select("doc_id", "held_out", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIMIT).cast("int"))
