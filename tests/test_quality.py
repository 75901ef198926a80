"""Checks of stored tables on rows built to break them."""

from __future__ import annotations

from curato.operators import quality as Q
from curato.schemas import TEXT_LIMITS


def tables_of(spark):
    """Tables with missing values, a repeated key, orphans and long text, all made up for the test."""
    state = [("1", "a"), ("1", "b"), (None, "c"), ("2", None), (None, None), ("3", "d")]
    prices = [("1", "A", "x", "t", 5), ("1", "A", "x", "t", None), ("1", None, "x", "t", 5), ("1", None, "x", "t", 5), ("9", "A", "x", "t", 5)]
    days = [("2", "2026-11-01"), ("2", "2026-11-01"), ("2", None), (None, "2026-11-01"), ("8", "2026-11-01"), ("8", "2026-11-02")]
    key = "exhibition_id string, seat_grade string, price_grade string, price_type_code string, sales_price int"
    snapshots = spark.createDataFrame(days, "exhibition_id string, day string").selectExpr("exhibition_id", "cast(day as date) snapshot_date")
    return {
        "exhibition_state": spark.createDataFrame(state, "exhibition_id string, title string"),
        "price_option_state": spark.createDataFrame(prices, key),
        "audience_snapshots": snapshots,
        "rank_snapshots": snapshots.limit(0),
    }


def test_summary_counts_every_kind_of_fault(spark):
    got = {r.check_name: r.failing for r in Q.quality_checks(tables_of(spark)).collect()}
    assert len(got) == 15
    assert {name: n for name, n in got.items() if n} == {
        "not_null:exhibition_state.exhibition_id": 2, "not_null:exhibition_state.title": 2,
        "not_null:price_option_state.sales_price": 1,
        "not_null:audience_snapshots.exhibition_id": 1, "not_null:audience_snapshots.snapshot_date": 1,
        "unique:exhibition_state": 1, "unique:price_option_state": 1, "unique:audience_snapshots": 1,
        "orphans:price_option_state": 1, "orphans:audience_snapshots": 3,
    }


def test_a_row_can_break_several_rules(spark):
    rows = Q.check_not_null(tables_of(spark)["exhibition_state"], "exhibition_state", ("exhibition_id", "title")).collect()
    assert sorted((r.column_name, r.exhibition_id or "") for r in rows) == [("exhibition_id", ""), ("exhibition_id", ""), ("title", ""), ("title", "2")]


def test_limits_count_characters_and_read_the_table_once(spark, data_root):
    limits = {"exhibition_id": 3, "title": 4}
    df = spark.createDataFrame([("1234", "전시전시회"), ("123", "전시전시"), (None, "title"), ("1", None)], "exhibition_id string, title string")
    got = {(r.column_name, r.exhibition_id, r.text_length) for r in Q.check_column_limits(df, "t", limits).collect()}
    assert got == {("exhibition_id", "1234", 4), ("title", "1234", 5), ("title", None, 5)}
    stored = spark.read.parquet(str(data_root / "sf0.001" / "exhibition_state.parquet"))
    plan = Q.check_column_limits(stored, "exhibition_state", TEXT_LIMITS["exhibition_state"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
