"""Samples by hash."""

from pyspark.sql import functions as F

from curato.llm import sampling


def test_very_large_tables_are_still_sampled():
    for total in (50_000_000_000, 10**13):
        assert abs(sampling.hash_limit(10_000, total) / sampling.HASHES * total - 10_000) < 1
    assert sampling.hash_limit(10, 0) == sampling.hash_limit(10, 10) == sampling.HASHES


def test_sample_size(spark):
    rows = spark.range(20_000)
    assert 800 < rows.where(sampling.sampled(F.col("id"), 1_000, 20_000)).count() < 1_200
    assert rows.where(sampling.sampled(F.col("id"), 20_000, 20_000)).count() == 20_000
