"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np

from curato.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, limit=vectors.LIMIT):
    ids = [r[0] for r in rows]
    units = np.array([r[1] for r in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= limit) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    reach = np.array(ids)
    while True:
        low = np.minimum(reach, np.where(near, reach[None, :], reach.max()).min(axis=1))
        if (low == reach).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), reach)}
        reach = low


def planted(rng, n, size=64):
    """Random vectors; every second one gets a partner at a cosine from 0.9 to 1, some get exact copies."""
    rows = []
    while len(rows) < n:
        x, y = rng.normal(size=(2, size))
        x /= np.linalg.norm(x)
        y -= (y @ x) * x
        y /= np.linalg.norm(y)
        cosine = rng.uniform(0.9, 1)
        label = int(rng.integers(3))
        group = [x, cosine * x + np.sqrt(1 - cosine**2) * y, rng.normal(size=size)] + [x] * (rng.random() < 0.1)
        rows += [(len(rows) + i, np.float32(v).tolist(), label) for i, v in enumerate(group)]
    return rows


def test_finds_nearly_all_links_and_no_false_ones(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 50)
    monkeypatch.setattr(vectors, "SLICE_VECTORS", 64)
    rows = planted(np.random.default_rng(3), 3_000)
    want = brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) > 0.97 * sum(n for n, _ in want.values())


def test_crowded_groups_are_exact_in_one_cell(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_VECTORS", 100)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    rows = [(i, np.float32(centre + rng.normal(size=16) * 0.25).tolist(), i % 2) for i in range(600)]
    want = brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    close = sum(got[i] == want[i] for i in want)
    assert close > 0.97 * len(want)


def test_dense_group_with_many_drawn_centres(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(vectors, "SLICE_VECTORS", 400)
    rng = np.random.default_rng(5)
    middle, *sides = rng.normal(size=(1_501, 64))
    middle /= np.linalg.norm(middle)
    rows = []
    for i, side in enumerate(sides):
        side -= (side @ middle) * middle
        cosine = rng.uniform(0.94, 0.99)
        member = cosine * middle + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)
        rows.append((i, np.float32(member).tolist(), 1))
    rows += [(len(rows) + i, np.float32(v).tolist(), 1) for i, v in enumerate(rng.normal(size=(500, 64)))]
    want = brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) > 0.99 * sum(n for n, _ in want.values())


def test_odd_rows(spark):
    x = [1.0, 2.0, 0.0]
    rows = [(1, x, 1), (2, [2.0, 4.0, 0.0], 1), (2, x, 1), (3, x, None), (4, None, 1), (5, [0.0] * 3, 1), (6, [1.0, None, 0.0], 1),
            (7, [1.0, float("nan"), 0.0], 1), (8, [float("inf"), 1.0, 0.0], 1), (9, [], 1), (10, [1.0, 2.0], 1), (None, x, 1), (11, x, 2)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("node", vectors.F.lit("x"))
    got = sorted((tuple(r) for r in vectors.near_duplicates(df).collect()), key=lambda r: (r[0] is None, r))
    assert got[:3] == [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False)]
    assert got[3:-1] == [(i, 0, i, True) for i in range(3, 12)]
    assert got[-1] == (None, 3, 1, False)
    assert vectors.near_duplicates(df.limit(0)).count() == 0
