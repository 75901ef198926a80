"""Streams of rows sorted by key, cut into their groups inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], value: str, most: int | None = None
) -> Iterator[tuple[tuple, np.ndarray, bool]]:
    """Groups of two or more rows with equal `keys`: the key, the values, and whether it is whole.

    `keys` and `value` name columns of whole numbers without nulls, and the rows come sorted by
    `keys`.  A group with more than `most` values is handed on in pieces that are marked as not
    whole, so that no more than about one batch beyond `most` is held at once.
    """
    held: list[np.ndarray] = []
    held_key: tuple | None = None
    split = False

    def close() -> Iterator[tuple[tuple, np.ndarray, bool]]:
        values = np.concatenate(held) if held else np.array([], np.int64)
        if split and values.size or values.size > 1:
            yield held_key, values, not split

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        values = batch.column(value).to_numpy(zero_copy_only=False)
        changed = np.zeros(len(values) - 1, bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        ends = np.concatenate([starts[1:], [len(values)]])
        # Groups of one row inside the batch can't link; the first and last may go on elsewhere.
        wanted = ends - starts > 1
        wanted[0] = wanted[-1] = True
        for start, end in zip(starts[wanted].tolist(), ends[wanted].tolist()):
            key = tuple(column[start].item() for column in columns)
            if key != held_key:
                yield from close()
                held, held_key, split = [], key, False
            held.append(values[start:end])
            if most is not None and (split or sum(map(len, held)) > most):
                split = True
                yield from close()
                held = []
    yield from close()
