"""History analyses without a SQL statement of their result, checked
against exact values worked out in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from curato import jobs
from curato.plans.load import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_are_close_in_rank(spark, data_root, folder):
    root = str(data_root / folder)
    tables = Warehouse.at(root).tables(spark)
    region = {r["exhibition_id"]: (r["location"] or "기타") for r in tables["exhibition_state"].collect()}
    values = defaultdict(list)
    for r in tables["price_option_state"].collect():
        if r["sales_price"] is not None and r["sales_price"] > 0 and r["exhibition_id"] in region:
            values[region[r["exhibition_id"]]].append(r["sales_price"])
    out = {r["location"]: r for r in jobs.approx_price_quantiles_job(spark, root).collect()}
    assert set(out) == set(values)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        row = out[loc]
        assert row["n"] == n
        assert row["p25"] <= row["p50"] <= row["p75"]
        slack = max(1.0, 0.01 * n)
        for q, p in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks, f"{loc}: {p} is not a value of the region"
            assert min(abs(r - q * n) for r in ranks) <= slack, (loc, q, p, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_coordinate_gaps_against_plain_python(spark, data_root, folder):
    from curato.sources import feeds as P
    from curato.sources import landed as L

    root = str(data_root / folder)
    places = P.read_places(L.read_feed(spark, root, "place_feed")).collect()
    summaries = P.read_summaries(L.read_feed(spark, root, "summary_feed")).collect()
    hosted = defaultdict(set)
    for s in summaries:
        if s["place_code"]:
            hosted[(s["run_id"], s["place_code"])].add(s["exhibition_id"])
    expected = sorted(
        (p["run_id"], p["place_code"], len(hosted.get((p["run_id"], p["place_code"]), ())))
        for p in places if p["latitude"] is None or p["longitude"] is None
    )
    got = sorted((r["run_id"], r["place_code"], r["products"])
                 for r in jobs.place_coordinate_gaps_job(spark, root).collect())
    assert got == expected
    assert any(n > 0 for _, _, n in got)
