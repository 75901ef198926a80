"""Vector codes against plain rounds that compare every part with every entry."""

import numpy as np

from curato.llm import codes

SCHEMA = "vec_id bigint, embedding array<float>, label string"


def plain(rows):
    """Codes and errors by vec_id, and the codebooks."""
    rows = sorted(rows, key=lambda r: r[0])
    parts = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * codes.SCALE).astype(int).reshape(len(rows), 8, -1)
    book = parts[:16].swapaxes(0, 1).copy()
    for turn in range(7):
        squares = ((parts[:, :, None] - book) ** 2).sum(axis=3)
        code = squares.argmin(axis=2)
        for part, entry in np.ndindex(book.shape[:2]) if turn < 6 else ():
            own = parts[code[:, part] == entry, part]
            if len(own):
                book[part, entry] = own.sum(axis=0) // len(own)
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, code, squares.min(axis=2).sum(axis=1))}, book


def compress(spark, rows):
    coded, book = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()}, book


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    rows = [(i, np.float32(centres[i % 30] + 0.2 * rng.normal(size=24)).tolist(), None) for i in range(900)]
    rows += [(i, rng.integers(-1, 2, size=24).astype(float).tolist(), None) for i in range(900, 1_100)]
    got, book = compress(spark, rows)
    want, want_book = plain(rows)
    assert (book == want_book).all() and got == want


def test_odd_rows(spark):
    rows = [(5, [1.0] * 8, "a"), (7, [-0.3] * 8, None), (8, [0.0] * 8, "a")]
    odd = [(1, None, "a"), (2, [None] * 8, "a"), (3, [float("nan")] * 8, "a"), (4, [float("inf")] * 8, None), (6, [], "a"),
           (9, [1.0] * 16, "a"), (None, [1.0] * 8, "a")]
    got, _ = compress(spark, rows + odd)
    assert got == plain(rows)[0]
    huge, _ = compress(spark, [(1, [3e38] * 8, None), (2, [-3e38] * 8, None)])
    assert huge == {1: (bytes(8), 0), 2: (bytes([1] * 8), 0)}
    short, book = compress(spark, [(1, [1.0, 2.0, 3.0], None), (2, [4.0, 5.0, 6.0], None)])
    assert short == {1: (bytes(8), 0), 2: (bytes([1, 1, 1, 0, 0, 0, 0, 0]), 0)} and book.shape == (8, 2, 1)
    assert compress(spark, [])[0] == {}


def test_label_errors_add_up_by_label(spark):
    rows = [(1, b"", 3, "a"), (2, b"", 4, "a"), (3, b"", 5, None), (4, b"", 6, ""), (5, b"", 7, None)]
    coded = spark.createDataFrame(rows, "vec_id bigint, code binary, error bigint, label string")
    assert {r.vec_id: r.label_error for r in codes.with_label_errors(coded).collect()} == {1: 7, 2: 7, 3: 12, 4: 6, 5: 12}


def test_bounds_rule_out_most_comparisons_and_no_change():
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(16, 8, 4))[rng.integers(16, size=2_000)] * 4_000 + rng.normal(size=(2_000, 8, 4)) * 300).astype(int)
    book = vectors[:16].swapaxes(0, 1).copy()
    history, code = [book], np.zeros((2_000, 8), int)
    bounds, measured, compared = np.zeros((2_000, 8)), np.zeros((2_000, 8), int), []
    for _ in range(6):
        squares, count = codes.assign(vectors, history, code, bounds, measured)
        every = ((vectors[:, :, None] - history[-1]) ** 2).sum(axis=3)
        assert (code == every.argmin(axis=2)).all() and (squares == every.min(axis=2)).all()
        compared.append(count)
        history.append(history[-1] + rng.integers(-40, 41, size=book.shape))
    assert compared[0] == code.size and sum(compared[1:]) < 0.5 * 5 * code.size
