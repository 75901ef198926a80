"""Vectors compressed to a few bytes: one codebook entry for each of their parts.

Codebooks are refined in rounds, in whole numbers, so results don't depend on how the vectors are spread.  A
round has to find the nearest entry of every part, but seldom compares it with all of them: with each part is
kept how far its second-nearest entry was, and in which round that was measured.  Since all earlier codebooks
are kept too, the bound shrinks only by the distance between where an entry was then and where it is now, which is
less than the sum of its steps (Newling and Fleuret, 2016).  Only where the bound can't rule out a change
are all entries compared again.

Vectors are held in blocks, one row each, together with their codes, bounds and sums for the next codebook, so
a round reads and writes blocks and only sums of a fixed size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.spread import attach
from curato.llm.storage import Rounds, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Whole components beyond this count as this, so that all sums fit.
LARGEST = 1 << 26
#: Relative error allowed for when distances are compared as floating-point numbers.
SLACK = 1e-9

_STATE = "codes array<tinyint>, bounds array<double>, measured array<tinyint>, sums array<bigint>, errors array<bigint>"


def _cut(values: pa.ListArray | pa.Array, rows: int) -> np.ndarray:
    """Whole components of `rows` vectors: row, part, position."""
    return values.to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, PARTS, -1)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and the distance of the next one."""
    squares = ((parts[:, None] - book) ** 2).sum(axis=2)
    codes = squares.argmin(axis=1)
    squares[np.arange(len(parts)), codes] = np.iinfo(np.int64).max
    return codes, np.sqrt(squares.min(axis=1).astype(float))


def drifts(history: list[np.ndarray]) -> np.ndarray:
    """Farthest move of any entry but one from each earlier codebook to the latest: round, part, entry left out."""
    moves = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(axis=3).astype(float))
    if moves.shape[2] == 1:
        return np.zeros_like(moves)
    top = np.sort(moves, axis=2)
    return np.where(moves == top[..., -1:], top[..., -2:-1], top[..., -1:])


def assign(
    vectors: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray, measured: np.ndarray
) -> tuple[np.ndarray, int]:
    """Brings codes, bounds and their rounds up to the latest codebook in place.

    Returns the squared distances to the assigned entries, and how many parts were compared with all entries.
    """
    book, now, moved = history[-1], len(history) - 1, drifts(history)
    squares, compared = np.empty(codes.shape, np.int64), 0
    for p in range(PARTS):
        parts, code = vectors[:, p], codes[:, p]
        own = ((parts - book[p, code]) ** 2).sum(axis=1)
        reach, drift = np.sqrt(own.astype(float)), moved[measured[:, p], p, code]
        # A part keeps its entry if no other one can have come as close.
        open_ = np.flatnonzero(reach + SLACK * (reach + drift + bounds[:, p]) >= bounds[:, p] - drift)
        codes[open_, p], bounds[open_, p] = nearest_entries(parts[open_], book[p])
        measured[open_, p] = now
        own[open_] = ((parts[open_] - book[p, codes[open_, p]]) ** 2).sum(axis=1)
        squares[:, p], compared = own, compared + len(open_)
    return squares, compared


def _summed(vectors: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry the sum of its parts, and their number in the last place."""
    sums = np.zeros((PARTS, entries, vectors.shape[2] + 1), np.int64)
    for p in range(PARTS):
        np.add.at(sums[p, :, :-1], codes[:, p], vectors[:, p])
        sums[p, :, -1] = np.bincount(codes[:, p], minlength=entries)
    return sums


def as_row(column: pa.Array) -> pa.ListArray:
    """A column as the only value of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch, before any entry is assigned."""
    for batch in batches:
        if size := len(batch):
            empty = {"codes": np.zeros(size * PARTS, np.int8), "bounds": np.zeros(size * PARTS),
                     "measured": np.zeros(size * PARTS, np.int8), "sums": np.array([], np.int64), "errors": np.array([], np.int64)}
            columns = [batch.column("vec_id"), batch.column("label"), batch.column("values").flatten(), *map(pa.array, empty.values())]
            yield pa.RecordBatch.from_arrays([as_row(column) for column in columns], ["ids", "labels", "values", *empty])


def _round(history: list[np.ndarray]) -> Callable:
    """Blocks assigned to the latest codebook."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in batch.schema.names if name != "labels"}
                vectors = _cut(row["values"], len(row["ids"]))
                codes, bounds, measured = (
                    row[name].to_numpy().reshape(-1, PARTS).astype(kind)
                    for name, kind in (("codes", np.int64), ("bounds", float), ("measured", np.int64))
                )
                squares, _ = assign(vectors, history, codes, bounds, measured)
                sums = _summed(vectors, codes, history[-1].shape[1])
                state = (codes.astype(np.int8), bounds, measured.astype(np.int8), sums, squares.sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(i, 1) for name in ("ids", "labels", "values")), *(as_row(pa.array(s.ravel())) for s in state)],
                    batch.schema.names,
                )

    return run


def _refined(book: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """The next codebook: entries become the mean of their parts, rounded down; unused ones stay."""
    sums = blocks.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"))
    totals = np.zeros(PARTS * book.shape[1] * (book.shape[2] + 1), object)
    for row in sums.collect():
        totals[row["at"]] = int(row["n"])
    totals = totals.reshape(PARTS, book.shape[1], -1)
    used = totals[..., -1:] > 0
    return np.where(used, totals[..., :-1] // np.where(used, totals[..., -1:], 1), book).astype(np.int64)


def _to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            codes = batch.column("codes")[i].values.to_numpy().reshape(-1, PARTS).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[i].values, batch.column("labels")[i].values,
                 pa.array([code.tobytes() for code in codes], pa.binary()), batch.column("errors")[i].values],
                ["vec_id", "label", "code", "error"],
            )


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of `vectors` (vec_id, embedding, label), and the codebooks: part, entry, position.

    The table has vec_id, label as text, code (one byte for each part) and error, the squared distance to the entries.  Components
    are taken times `SCALE`, rounded down.  The first codebook has the parts of the vectors with the smallest
    vec_id.  Rows whose vec_id or vector is null, and vectors that are empty or have a null or non-finite component,
    are left out, and so are vectors whose length differs from the first one's.  Vectors whose length is no
    multiple of `PARTS` are filled up with zeros.  Components beyond `LARGEST` count as that.  Repeated rows count as rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    most = F.lit(float(LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, most), -most)).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.pmod(-F.size("embedding"), F.lit(PARTS))))
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.size("embedding").alias("size"), filled.alias("values"))
    first = rows.orderBy("vec_id", "values").limit(ENTRIES).collect()
    size = first[0]["size"] if first else 0
    rows = rows.where(F.col("size") == size).select("vec_id", "label", "values")
    if first and any(row["size"] != size for row in first):
        first = rows.orderBy("vec_id", "values").limit(ENTRIES).collect()
    start = np.array([row["values"] for row in first], np.int64).reshape(len(first), PARTS, -1 if first else 1)
    history = [start.swapaxes(0, 1)]
    rounds = Rounds(vectors.sparkSession, "codes")
    blocks = rounds.write(rows.mapInArrow(_to_blocks, f"ids array<bigint>, labels array<string>, values array<int>, {_STATE}"))
    for _ in range(ROUNDS if first else 0):
        blocks = rounds.write(blocks.mapInArrow(_round(history), blocks.schema))
        history.append(_refined(history[-1], blocks))
    blocks = blocks.mapInArrow(_round(history), blocks.schema)
    return blocks.select("ids", "labels", "codes", "errors").mapInArrow(_to_vectors, "vec_id bigint, label string, code binary, error bigint"), history[-1]


def with_label_errors(coded: DataFrame) -> DataFrame:
    """`coded` with label_error, the error summed over the vectors of the same label; null is a label of its own."""
    rows = stored(
        coded.select("vec_id", "code", "error", F.col("label").isNull().alias("missing"), F.coalesce("label", F.lit("")).alias("name")),
        "codes-labelled",
    )
    keys = ["missing", "name"]
    return attach(rows, rows.groupBy(*keys).agg(F.sum("error").alias("label_error")), keys, F.col("vec_id")).drop(*keys)
