"""Nearest neighbours over partitions learned from a neighbour graph.

A bounded sample of the vectors is joined with its own nearest neighbours into a graph, and the graph is cut in
halves again and again until it has the wanted number of equal parts with few links between them.  A small
classifier learns to tell a vector's part (Dong and others, 2020).  It places every vector in its most probable
part and sends a query to several, whose vectors are then compared in full.  How many parts a query visits is
measured on sampled vectors that the classifier has not seen.

Parts are stored in slices and their queries in blocks, so that a part holding a third of all vectors is searched
by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.llm.sampling import sampled
from curato.llm.storage import stored

NEIGHBOURS = 10
#: Vectors that the parts are learned from, at most about this many.
SAMPLE = 10_000
#: Vectors in a part on average; more where there would be over `MOST_PARTS` parts.
PART_VECTORS = 2_048
MOST_PARTS = 256
#: Share of the sampled neighbours that the visited parts must hold.
RECALL = 0.94
#: Stored vectors and queries that one task compares at once.
SLICE_VECTORS = 8_192
BLOCK_QUERIES = 16_384
ROWS = 256
PAIRS = 100_000


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def neighbour_graph(units: np.ndarray, links: int = NEIGHBOURS) -> np.ndarray:
    """Positions of each vector's nearest others."""
    units = units.astype(np.float32)
    found, squares = [], (units**2).sum(axis=1)
    for start in range(0, len(units), ROWS):
        rows = units[start : start + ROWS]
        far = squares - 2 * rows @ units.T
        far[np.arange(len(rows)), start + np.arange(len(rows))] = np.inf
        found.append(np.argpartition(far, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node; `parts` is a power of two, and sizes differ by one at most for each halving.

    Each part is cut at the median of values that neighbours share: random ones, averaged over the graph
    again and again with their mean taken out, until only the smoothest differences remain.
    """
    size, links = graph.shape
    a, b = np.repeat(np.arange(size), links), graph.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part, count, rng = np.zeros(size, np.int64), 1, np.random.default_rng(size)
    while count < parts:
        inside = part[a] == part[b]
        a, b = a[inside], b[inside]
        degree = np.bincount(a, minlength=size) + 1.0
        weight = np.bincount(part, weights=degree)
        value = rng.normal(size=size)
        for _ in range(60):
            value = (value + np.bincount(a, weights=value[b], minlength=size)) / degree
            value -= (np.bincount(part, weights=value * degree) / weight)[part]
            value /= np.sqrt(np.bincount(part, weights=value**2))[part] + 1e-300
        order = np.lexsort((value, part))
        sizes = np.bincount(part, minlength=count)
        place = np.empty(size, np.int64)
        place[order] = np.arange(size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part, count = 2 * part + (2 * place >= sizes[part]), 2 * count
    return part


def features(vectors: np.ndarray) -> np.ndarray:
    """What the classifier sees: directions, and a constant."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.hstack([scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones((len(vectors), 1))])


def train_classifier(inputs: np.ndarray, shares: np.ndarray, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Weights of a softmax regression on the shares of the parts (Adam on all rows at once)."""
    weights = np.zeros((inputs.shape[1], shares.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = inputs @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        slope = inputs.T @ (chances - shares) / len(inputs)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_parts(vectors: np.ndarray, parts: int) -> tuple[np.ndarray, int]:
    """The classifier's weights, and how many parts a query has to visit."""
    inputs = features(vectors)
    graph = neighbour_graph(vectors)
    part = balanced_parts(graph, parts)
    shares = np.eye(parts)[part]
    for column in graph.T:
        shares[np.arange(len(vectors)), part[column]] += 1 / graph.shape[1]
    unseen = np.arange(len(vectors)) % 5 == 0
    weights = train_classifier(inputs[~unseen], shares[~unseen] / 2)
    scores = inputs @ weights
    placed = scores.argmax(axis=1)
    # The place of each neighbour's part among the parts by their probability for the query.
    order = np.argsort(np.argsort(-scores[unseen], axis=1), axis=1)
    visits = np.take_along_axis(order, placed[graph[unseen]], axis=1)
    reached = np.cumsum(np.bincount(visits.ravel(), minlength=parts)) / visits.size
    return weights, int(np.argmax(reached >= RECALL)) + 1


def _learner(counts: dict[int, int]) -> Callable:
    """Classifiers for the sampled vectors of each length; `counts` has the vectors of each length in all."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [batch for batch in batches if len(batch)]
        for size, total in counts.items() if sample else ():
            own = pa.Table.from_batches(sample).filter(pc.field("size") == size).combine_chunks()
            parts = min(MOST_PARTS, 1 << max(0, (total // PART_VECTORS).bit_length() - 1))
            if parts > 1 and len(own) > 10 * parts:
                weights, visits = learn_parts(matrix(own["embedding"].combine_chunks()), parts)
                columns = ([size], [parts], [visits], [weights.ravel()])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "parts", "visits", "weights"])

    return learn


def learn_index(rows: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """Classifier and visits for each vector length; lengths with few vectors have a single part and no entry.

    One task learns from the sample, which is bounded, and the driver only gets the weights."""
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    drawn = rows.where(sampled(F.col("vec_id"), SAMPLE, sum(counts.values()))).select("size", "embedding")
    learned = drawn.repartition(1).mapInArrow(_learner(counts), "size bigint, parts bigint, visits bigint, weights array<double>")
    return {r["size"]: (np.array(r["weights"]).reshape(-1, r["parts"]), r["visits"]) for r in learned.collect()}


def _placer(index: dict[int, tuple[np.ndarray, int]], visiting: bool) -> Callable:
    """Adds the most probable part, or all parts to visit."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                parts = np.zeros((len(rows), 1), np.int64)
                if size in index:
                    weights, visits = index[size]
                    order = np.argsort(-(features(matrix(rows.column("embedding"))) @ weights), axis=1, kind="stable")
                    parts = order[:, : visits if visiting else 1]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(parts.tolist(), pa.list_(pa.int64()))], [*rows.schema.names, "parts"]
                )

    return place


class Slice:
    """Stored vectors that queries are compared with."""

    def __init__(self, k: int):
        self.k, self.held, self.ready = k, [], False

    def _prepare(self) -> None:
        rows = pa.Table.from_batches(self.held).sort_by("vec_id").combine_chunks()
        ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"].combine_chunks())
        # Of equal vectors only the k smallest ids, and one more for the query itself, can be among the k nearest.
        _, same = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)
        order = np.argsort(same, kind="stable")
        counts = np.bincount(same)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
        kept = np.sort(order[place <= self.k])
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.squares = (self.vectors**2).sum(axis=1)
        self.ready = True

    def search(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, stored id and distance of each query's k nearest here, its own row left out."""
        if not self.held:
            return ids[:0], ids[:0], np.array([])
        if not self.ready:
            self._prepare()
        own = (queries**2).sum(axis=1)[:, None]
        rough = own + self.squares - 2 * queries @ self.vectors.T
        rough[ids[:, None] == self.ids] = np.inf
        last = min(self.k, len(self.ids)) - 1
        limit = np.partition(rough, last, axis=1)[:, last, None] + 1e-12 * (own + self.squares.max())
        near, other = np.nonzero((rough <= limit) & (rough < np.inf))
        exact = [
            np.sqrt(((queries[near[i : i + PAIRS]] - self.vectors[other[i : i + PAIRS]]) ** 2).sum(axis=1))
            for i in range(0, len(near), PAIRS)
        ]
        distance = np.concatenate(exact) if exact else np.array([])
        order = np.lexsort((self.ids[other], distance, near))
        near, other, distance = near[order], other[order], distance[order]
        counts = np.bincount(near, minlength=len(ids))
        first = np.arange(len(near)) - np.repeat(np.cumsum(counts) - counts, counts) < self.k
        return ids[near[first]], self.ids[other[first]], distance[first]


def _searcher(k: int) -> Callable:
    """Nearest neighbours of rows sorted by their place, stored vectors before queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, here = None, Slice(k)
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(name).to_numpy() for name in ("size", "part", "slice", "block", "role")], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for start, end in zip(starts, starts[1:]):
                if (new := tuple(keys[start, :4].tolist())) != key:
                    key, here = new, Slice(k)
                if not keys[start, 4]:
                    here.held.append(batch.slice(start, end - start))
                    continue
                for at in range(start, end, ROWS):
                    rows = batch.slice(at, min(ROWS, end - at))
                    found = here.search(rows.column("vec_id").to_numpy(), matrix(rows.column("embedding")))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    return run


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint"), "embedding", F.size("embedding").cast("bigint").alias("size")
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of `vectors` found nearest to each row of `queries`: query_id, rank, vec_id and score.

    Both have vec_id and embedding.  The score is the Euclidean distance in double precision; ties go to the smaller
    vec_id.  Rows with the query's own vec_id are left out, and a query with fewer than k others gets them all.
    Rows whose vec_id or vector is null, and vectors that are empty or zero or have a null or non-finite
    component, take no part.  Vectors are only compared with those of the same length.  Repeated stored
    rows count as rows; of repeated queries one is answered.
    """
    rows = _usable(vectors)
    index = learn_index(rows)
    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    placed = stored(rows.mapInArrow(_placer(index, False), f"{columns}, parts array<bigint>"), "neighbours-placed")
    sought = stored(
        _usable(queries).dropDuplicates(["vec_id"]).mapInArrow(_placer(index, True), f"{columns}, parts array<bigint>"),
        "neighbours-queries",
    )
    kept, asked = (df.select("vec_id", "embedding", "size", F.explode("parts").alias("part")) for df in (placed, sought))
    place = ["size", "part"]
    # One row per part, so the table stays small.
    grid = stored(
        kept.groupBy(*place).count().withColumnRenamed("count", "rows").join(asked.groupBy(*place).count(), place).select(
            *place, F.ceil(F.col("rows") / SLICE_VECTORS).alias("slices"), F.ceil(F.col("count") / BLOCK_QUERIES).alias("blocks")
        ),
        "neighbours-grid",
    )

    def dealt(df: DataFrame, role: int, own: str, own_size: str, other: str, other_size: str) -> DataFrame:
        """Each row in one part of its own side, copied to every part of the other side."""
        return (
            df.join(grid, place)
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_size)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_size) - 1)))
            .select(*place, "slice", "block", F.lit(role).alias("role"), "vec_id", "embedding")
        )

    cell = [*place, "slice", "block"]
    found = (
        dealt(kept, 0, "slice", "slices", "block", "blocks")
        .union(dealt(asked, 1, "block", "blocks", "slice", "slices"))
        .repartition(*cell)
        .sortWithinPartitions(*cell, "role")
        .mapInArrow(_searcher(k), "query_id bigint, vec_id bigint, score double")
    )
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
