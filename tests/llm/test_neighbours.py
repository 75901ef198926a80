"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest

from curato.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(rows, queries, k=10):
    """Per query the k nearest (vec_id, distance), equal distances by vec_id."""
    ids, found = np.array([r[0] for r in rows]), {}
    table = np.array([r[1] for r in rows], np.float32).astype(float)
    for query in queries:
        distance = np.sqrt(((table - table[ids == query][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
        found[query] = [(int(ids[i]), distance[i]) for i in order]
    return found


def search(spark, rows, each):
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.nearest(table, table.where(f"vec_id % {each} = 0")).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def test_one_part_is_exact_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE_VECTORS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, size=4).astype(float).tolist()) for i in range(400)]
    rows = [r for r in rows if any(r[1])]
    odd = [(1_000, None), (1_010, []), (1_020, [0.0] * 4), (1_030, [1.0, None, 0.0, 0.0]), (1_040, [float("nan"), 1.0, 1.0, 1.0]),
           (1_050, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    queries = [r[0] for r in rows if r[0] % 10 == 0]
    got = search(spark, rows + odd, 10)
    want = brute_force(rows, queries)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12) for q in want)


def test_vectors_of_other_lengths_are_apart_and_few_others_are_all_returned(spark):
    rows = [(i, [1.0 + i, 1.0]) for i in range(4)] + [(i, [1.0, 1.0 + i, 2.0]) for i in range(4, 7)] + [(10, [5.0])]
    got = search(spark, rows, 2)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {0: [1, 2, 3], 2: [1, 3, 0], 4: [5, 6], 6: [5, 4]}


def test_empty_table(spark):
    assert search(spark, [], 1) == {}


def test_learned_parts_find_nine_of_ten(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 250)
    monkeypatch.setattr(neighbours, "SAMPLE", 2_000)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    rows = [(i, np.float32(centres[rng.integers(40)] + 0.7 * rng.normal(size=32)).tolist()) for i in range(4_000)]
    index = neighbours.learn_index(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "cast(size(embedding) as bigint) size"))
    weights, visits = index[32]
    assert weights.shape == (33, 16) and visits < 16
    got, want = search(spark, rows, 20), brute_force(rows, range(0, 4_000, 20))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


@pytest.mark.parametrize("parts", [2, 8])
def test_parts_are_balanced_and_keep_neighbours_together(parts):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8, 16))[np.arange(801) % 8] * 5 + rng.normal(size=(801, 16))
    graph = neighbours.neighbour_graph(vectors)
    part = neighbours.balanced_parts(graph, parts)
    sizes = np.bincount(part, minlength=parts)
    assert sizes.max() - sizes.min() <= np.log2(parts)
    assert (part[graph] == part[:, None]).mean() > 0.8
