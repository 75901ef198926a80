"""Shared fixtures: one local Spark session for the whole test run, and
helpers that build landed feed rows by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))

from curato.schemas import FEED_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("curato-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


T0 = dt.datetime(2026, 11, 1, 6, 0, 0)


def response(run_id: str, key, body, ok: bool = True, minutes: int = 0, status: int | None = None):
    """One landed response row; `body` may be a Python value (dumped as JSON) or raw text."""
    text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
    return (run_id, str(key), ok, status if status is not None else (200 if ok else 502), text,
            T0 + dt.timedelta(minutes=minutes))


def envelope(data, message: str = "success"):
    """The vendor's envelope around a payload."""
    return {"common": {"message": message, "code": "0"}, "data": data}


@pytest.fixture
def feed(spark):
    def make(rows):
        return spark.createDataFrame(rows, FEED_SCHEMA)

    return make
