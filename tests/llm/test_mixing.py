"""Source targets against resharing step by step, and the rows that a mix takes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curato.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if shares[s] > 3 * sizes[s]]
        if not over:
            return capped | shares
        capped |= {s: 3.0 * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 3, 50, 700, 90_000]) for s in [None, "", "a", "B", "é", "z", "aa", "zz"]}
    sizes["b"] = 10
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r for r in mixing.source_targets(df).collect()}
    want = plain_targets(sizes)
    assert {s: pytest.approx(t) for s, t in want.items()} == {s: r.target for s, r in got.items()}
    assert all(r.rate <= 3 for r in got.values())


def docs(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small", "x") for i in range(3_000)]
    rows += [(None, None, None, "n"), (5, "", "empty", "e")] + [(9_999, "a\x1cb c", "tiny", "t")] * 2
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, rate string")


def test_mix_comes_near_its_targets(spark):
    df = docs(spark)
    plan = mixing.mixing_plan(df)
    assert plan.count() == df.count()
    taken = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in taken.collect():
        assert row.taken == pytest.approx(row.target, rel=0.05), row
    mixed = mixing.mix_sources(df)
    assert mixed.columns == df.columns
    want = Counter()
    for row in plan.collect():
        want[row.doc_id] += row.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +want
    assert Counter(r.doc_id for r in mixing.mix_sources(df).collect()) == +want


def test_empty_table(spark):
    df = docs(spark).limit(0)
    assert mixing.mixing_plan(df).count() == 0 and mixing.mix_sources(df).count() == 0
