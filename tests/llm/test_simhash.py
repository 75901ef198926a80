"""SimHash fingerprints and groups against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from curato.llm import components, simhash


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest index reachable over pairs of at most four differing bits."""
    best = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and best[j] < best[i]:
                    best[i], changed = best[j], True
    return best


def texts(rng):
    words = [f"w{i}" for i in range(300)]
    out = [None, "", "one", "One", "a b c", "É a b c d"]
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(5, 200))
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    rows = texts(random.Random(seed))
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = [plain_print(t) for t in rows]
    assert [found[i].print % 2**64 for i in range(len(rows))] == prints
    assert [found[i].component_id for i in range(len(rows))] == plain_groups(prints)


def test_every_pair_within_the_radius_shares_a_bucket():
    rng = random.Random(3)
    masks = simhash.covering_masks(list(range(64)))
    for _ in range(2_000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flips & m for m in masks)


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    prints = {0}
    while len(prints) < 300:
        base = rng.choice(list(prints))
        prints.add(int(base) ^ sum(1 << int(b) for b in rng.choice(24, 3, replace=False)))
    prints = sorted(prints)
    df = spark.createDataFrame([(p,) for p in prints], "print bigint")
    roots = components.smallest_reachable(simhash.near_links(df, max_bucket=10))
    got = {r.node: r.root for r in roots.collect()}
    assert [got.get(p, p) for p in prints] == [prints[i] for i in plain_groups(prints)]


def test_components_of_a_long_chain(spark):
    n = 60
    links = spark.range(n - 1).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(100, 100), (200, 101), (101, 200)], "a bigint, b bigint"))
    got = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert got == {i: 0 for i in range(n)} | {101: 101, 200: 101}
    assert components.smallest_reachable(links.limit(0)).count() == 0


def test_keeps_one_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(3, long, "x"), (3, long, "x"), (1, long + " end", "y"), (3, "other words here entirely", "z"),
            (None, long, "n"), (None, "only without id", "m"), (7, None, "e"), (6, "", "e")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, print string")
    out = simhash.keep_one_of_each(df)
    assert out.columns == df.columns
    assert sorted((r.doc_id or 0, r.print) for r in out.collect()) == [(0, "m"), (1, "y"), (3, "z"), (6, "e")]
    assert simhash.keep_one_of_each(df.limit(0)).count() == 0
