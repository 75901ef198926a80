"""Jobs over a data folder: each reads its tables under `root` and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import codes, divergence, language, mixing, neighbours, pieces, quality, secret_scan, simhash, toxicity, vectors, warc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    docs = _table(spark, root, "documents")
    verdict = [*(f"m.{name}" for name in quality.COUNTS), "m.base_failed", "m.kept", "m.ratio", "m.bad_chunks"]
    return docs.select("doc_id", quality.quality_measures(docs["text"]).alias("m")).select("doc_id", *verdict)


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, its source's size and target, and the words that the mix takes of it."""
    plan = mixing.mixing_plan(_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts per pattern, a digest of the pattern matches, and all spans."""
    docs = _table(spark, root, "documents")
    scan = secret_scan.scanner(docs, secret_scan.learn_formats(docs))
    return docs.select("doc_id", scan(docs["text"]).alias("s")).select(
        "doc_id", "s.n_assign", "s.n_access", "s.n_hex", F.sha2(F.col("s.base"), 256).alias("base_sha256"), "s.spans"
    )


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(_table(spark, root, "documents"))


def pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding restores its text."""
    return pieces.encode_documents(_table(spark, root, "documents"))


def archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from web archives through their index."""
    return warc.archive_and_read_back(_table(spark, root, "pages"))


def vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near-duplicates of the same label: how many there are, and the smallest vec_id reachable."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one, by vec_id."""
    vecs = _table(spark, root, "embeddings")
    return neighbours.nearest(vecs, vecs.where("vec_id % 100 = 0"))


def divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each source differs from the others of its language, and by which terms."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code, its error and its label's, with a digest of the codebooks."""
    coded, books = codes.compress(_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.with_label_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
