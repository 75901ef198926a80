"""Samples by hash, which are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes are spread over this many values, far more than any table has rows.
HASHES = 1 << 60


def hash_limit(most: int, total: int) -> int:
    """The hashes, from 0 up to this one, that about `most` of `total` rows have."""
    return HASHES if total <= most else HASHES * most // total


def sampled(of: Column, most: int, total: int) -> Column:
    """Whether a row belongs to a sample of about `most` of `total` rows; rows with equal values stay together."""
    return F.pmod(F.xxhash64(of), F.lit(HASHES)) < hash_limit(most, total)
