"""Near-duplicate embeddings, compared by one-bit codes first.

Vectors are rotated at random and cut down to their signs.  With each code a correction factor is stored, the
product of the rotated unit vector and its own code.  The product of a code and another rotated vector,
divided by that factor, estimates the cosine without bias (Gao and Long, 2024), and its error has a known
spread.  Only pairs whose estimate comes within `SPREADS` spreads of the limit are recomputed in double
precision.

Vectors of a label are dealt into the cells of centres drawn from the data.  Each is stored in its nearest cell
and looked up in its `VISITS` nearest ones, which finds nearly all pairs near the limit and practically all
closer ones.  Centres keep a distance from each other, so that a dense group shares a cell instead of being
split over more cells than are looked up.  A crowded cell is stored in slices, each in a task of its own.
Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.components import smallest_reachable
from curato.llm.spread import attach
from curato.llm.storage import stored

LIMIT = 0.93
SPREADS = 3.0
VISITS = 8
#: Vectors in a cell on average; more where there would be over `MOST_CELLS` cells.
CELL_VECTORS = 1_000
MOST_CELLS = 20_000
#: Centres have cosines below this with each other.
CENTRE_LIMIT = 0.8
#: Vectors in a slice of a crowded cell; more where there would be over `MOST_SLICES` crowded cells.
SLICE_VECTORS = 8_192
MOST_SLICES = 100_000
#: Vectors looked up at once, and pairs recomputed at once.
BLOCK = 512
PAIRS = 100_000


@lru_cache(8)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length, scaled to length 1 in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each one's correction factor."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def _placer(centres: dict[int, tuple[np.ndarray, np.ndarray]]) -> Callable:
    """Adds code, factor and the nearest cells, nearest first; -1 is the only cell of a group without centres."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("family").to_numpy()
            order = np.argsort(groups, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
                if not rows.size:
                    continue
                part = batch.take(pa.array(rows))
                units = matrix(part.column("embedding"))
                codes, factors = encode(units)
                cells = np.full((len(rows), 1), -1)
                if (known := centres.get(int(groups[rows[0]]))) is not None:
                    names, places = known
                    cells = names[np.argsort(-(units @ places.T), axis=1, kind="stable")[:, :VISITS]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(map(bytes, codes), pa.binary()), pa.array(factors), pa.array(cells.tolist(), pa.list_(pa.int64()))],
                    [*part.schema.names, "code", "factor", "cells"],
                )

    return place


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[i] and b[i]; `roots` names the smallest member of each one's set."""
    while (apart := roots[a] != roots[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


class Slice:
    """The vectors stored in one slice of a cell, and their links with those looked up in it."""

    def __init__(self, limit: float):
        self.limit, self.parts, self.ready = limit, [], False

    def _columns(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        rows = rows.combine_chunks()
        cells = rows["cells"].combine_chunks()
        return (rows["node"].to_numpy(), rows["copies"].to_numpy(), matrix(rows["embedding"].combine_chunks()),
                cells.flatten().to_numpy().reshape(len(cells), -1))

    def _prepare(self) -> None:
        rows = pa.Table.from_batches(self.parts)
        self.nodes, self.copies, self.units, self.cells = self._columns(rows)
        size = self.units.shape[1]
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        factors = rows["factor"].to_numpy()
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        self.codes = signs / (np.sqrt(size) * factors[:, None]).astype(np.float32)
        spread = np.sqrt(np.maximum(0, 1 - factors**2) / max(1, size - 1)) / factors
        self.least = self.limit - SPREADS * spread * np.sqrt(1 - self.limit**2) - 1e-5
        self.links, self.roots, self.ready = np.zeros(len(rows), np.int64), np.arange(len(rows)), True

    def look_up(self, rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Node, links counted here, and a stored node that it links with, of looked-up rows that have any."""
        if not self.parts:
            return
        if not self.ready:
            self._prepare()
        for start in range(0, len(rows), BLOCK):
            nodes, copies, units, cells = self._columns(pa.Table.from_batches([rows.slice(start, BLOCK)]))
            turned = (units @ rotation(units.shape[1])).astype(np.float32)
            own, other = np.nonzero(turned @ self.codes.T >= self.least)
            counted, peer = np.zeros(len(nodes), np.int64), np.full(len(nodes), -1)
            for at in range(0, len(own), PAIRS):
                i, j = own[at : at + PAIRS], other[at : at + PAIRS]
                near = (np.einsum("ij,ij->i", units[i], self.units[j]) >= self.limit) & (nodes[i] != self.nodes[j])
                i, j = i[near], j[near]
                fresh = peer[i] < 0
                peer[i[fresh]] = j[fresh]
                merge(self.roots, peer[i], j)
                # A pair that is also found the other way round counts only once.
                both = (self.cells[j] == cells[i, :1]).any(axis=1)
                once = ~both | (nodes[i] < self.nodes[j])
                np.add.at(counted, i[once], self.copies[j[once]])
                np.add.at(self.links, j[once], copies[i[once]])
            linked = peer >= 0
            yield nodes[linked], counted[linked], self.nodes[peer[linked]]

    def close(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if self.ready:
            wanted = (self.links > 0) | (self.roots != np.arange(len(self.roots)))
            yield self.nodes[wanted], self.links[wanted], self.nodes[self.roots[wanted]]


def _linker(limit: float) -> Callable:
    """Links of rows sorted by slice, those stored there before those looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, here = None, Slice(limit)
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(name).to_numpy() for name in ("family", "cell", "slice", "role")], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for start, end in zip(starts, starts[1:]):
                found = []
                if (new := tuple(keys[start, :3].tolist())) != key:
                    found.extend(here.close())
                    key, here = new, Slice(limit)
                if keys[start, 3]:
                    found.extend(here.look_up(batch.slice(start, end - start)))
                else:
                    here.parts.append(batch.slice(start, end - start))
                for columns in found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "links", "peer"])
        for columns in here.close():
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "links", "peer"])

    return run


def _apart(units: np.ndarray) -> np.ndarray:
    """Positions of vectors that lie apart from each other; every other vector is close to one of them.

    Those with the most close ones go first, so that the middle of a dense group stands for all of it.
    """
    size, counts, close = len(units), [], []
    for start in range(0, size, BLOCK):
        near = units[start : start + BLOCK] @ units.T >= CENTRE_LIMIT
        counts.append(near.sum(axis=1))
        close.append(np.packbits(near, axis=1))
    close, free, kept = np.concatenate(close), np.ones(size, bool), []
    for i in np.argsort(-np.concatenate(counts), kind="stable").tolist():
        if free[i]:
            kept.append(i)
            free &= np.unpackbits(close[i], count=size) == 0
    return np.array(kept)


def _draw_centres(nodes: DataFrame, total: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """About one vector in `CELL_VECTORS`, about `MOST_CELLS` at most, less those close to another one, by family."""
    share = 1 / max(CELL_VECTORS, total / MOST_CELLS)
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40)))
    table = drawn.select("family", "node", "embedding").toArrow().combine_chunks()
    families = table["family"].to_numpy()
    centres = {}
    for family in np.unique(families).tolist():
        own = table.filter(pa.array(families == family)).combine_chunks()
        units = matrix(own["embedding"].combine_chunks())
        kept = _apart(units)
        centres[family] = own["node"].to_numpy()[kept], units[kept]
    return centres


def node_links(nodes: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Links between different vectors: node, links (with rows of other nodes) and peer, in parts to be summed.

    `nodes` has node, family, embedding and copies.  Only vectors of one family are compared, and they have
    equal lengths.  The peers connect all nodes that are linked directly or through others.
    """
    total = nodes.count()
    columns = "node bigint, family bigint, embedding array<float>, copies bigint"
    placed = stored(
        nodes.select("node", "family", F.col("embedding").cast("array<float>"), "copies").mapInArrow(
            _placer(_draw_centres(nodes, total)), f"{columns}, code binary, factor double, cells array<bigint>"
        ),
        "vectors-placed",
    )
    most = max(SLICE_VECTORS, total // MOST_SLICES)
    crowded = placed.groupBy("family", F.col("cells")[0].alias("cell")).count().where(F.col("count") > most).select(
        "family", "cell", F.ceil(F.col("count") / most).alias("slices")
    )
    slices = F.coalesce("slices", F.lit(1).cast("bigint"))
    kept = placed.withColumn("cell", F.col("cells")[0]).join(F.broadcast(crowded), ["family", "cell"], "left")
    kept = kept.withColumn("slice", F.pmod(F.xxhash64("node"), slices)).withColumn("role", F.lit(0))
    sought = placed.withColumn("cell", F.explode("cells")).join(F.broadcast(crowded), ["family", "cell"], "left")
    sought = sought.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1))).withColumn("role", F.lit(1))
    place = ["family", "cell", "slice"]
    return (
        kept.unionByName(sought)
        .drop("slices")
        .repartition(*place)
        .sortWithinPartitions(*place, "role")
        .mapInArrow(_linker(limit), "node bigint, links bigint, peer bigint")
    )


def near_duplicates(vectors: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Rows link when their labels are equal and their cosine is `limit` or more.  n_links counts the other
    rows linked directly, equal vectors included; component_id is the smallest vec_id reachable by links.
    A row without a label, or whose vector is null, empty or zero or has a null or non-finite component, links
    with nothing, and neither do vectors of different lengths.  Repeated rows count as rows.  A null vec_id is
    never the smallest, and its row is never kept.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64("label", F.size("embedding")).alias("family"),
        "embedding",
        F.xxhash64("label", "embedding").alias("hash_a"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("hash_b"),
    )
    good = rows.where("usable")
    keys = ["hash_a", "hash_b"]
    nodes = stored(
        good.groupBy(*keys)
        .agg(F.first("family").alias("family"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
             F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors-nodes",
    )
    found = stored(node_links(nodes, limit), "vectors-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(found.select(F.col("node").alias("a"), F.col("peer").alias("b"))).select("node", "root")
    named = nodes.select(*keys, "node", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    facts = attach(named, smallest, ["root"], F.col("node")).select(
        *keys, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    linked = attach(good.select("vec_id", *keys), facts, keys, F.col("vec_id")).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
