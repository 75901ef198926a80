"""Near-duplicate documents by SimHash fingerprints, found without misses.

A fingerprint has 64 bits, and documents link when theirs differ in at most
`MAX_BITS` of them.  Candidates come from covering locality-sensitive hashing
(Pagh, 2016): every bit position carries a non-zero vector over two elements
with `MAX_BITS + 1` digits, and each non-zero vector `v` gives a table whose
mask holds the positions whose vector has an odd product with `v`.  Any
`MAX_BITS` positions leave at least one `v` orthogonal to them all, so two
fingerprints within the radius agree on the whole mask of some table.

Documents with equal fingerprints are one node from the start.  A bucket then
yields only a spanning star for each group of linked fingerprints, never all of
its pairs.  A bucket with more than `MAX_BUCKET` different fingerprints is dealt
out again by masks over the bits that its table leaves free, by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.llm.components import smallest_reachable
from curato.llm.groups import sorted_groups
from curato.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Splitting a table's free bits again leaves groups of at most two to the power of 16 fingerprints.
MAX_BUCKET = 1 << 16


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of the word shingles of a text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < SHINGLE_WORDS:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
        starts = [0, *(i + 1 for i in spaces)]
        ends = [*spaces[SHINGLE_WORDS - 1 :], len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    prints = [fingerprint(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
    return pa.array(np.array(prints, np.uint64).view(np.int64))


def simhash(text: Column | str) -> Column:
    """The SimHash fingerprint of a text column as a long; null texts count as empty."""
    return _fingerprints(text)


def covering_masks(positions: list[int]) -> list[int]:
    """Masks over `positions` such that any `MAX_BITS` positions are all outside one of them."""
    vectors = (1 << (MAX_BITS + 1)) - 1
    own = {position: i % vectors + 1 for i, position in enumerate(positions)}
    return [
        sum(1 << position for position, vector in own.items() if (vector & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def spanning_stars(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of different fingerprints linked directly or through others: one of them, and the rest."""
    rest = prints
    while rest.size:
        centre, rest = rest[0], rest[1:]
        members, reached = [], np.array([centre])
        while reached.size and rest.size:
            near = np.zeros(rest.size, bool)
            for part in np.array_split(reached, reached.size * rest.size // 4_000_000 + 1):
                near |= (np.bitwise_count(part[:, None] ^ rest[None, :]) <= MAX_BITS).any(axis=0)
            reached, rest = rest[near], rest[~near]
            members.append(reached)
        if members and members[0].size:
            yield centre, np.concatenate(members)


def _linker(max_bucket: int | None):
    """Turns rows sorted by bucket into links; a bucket over the limit comes back as rows without a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, prints, whole in sorted_groups(batches, ["mask", "bucket"], "print", max_bucket):
            if not whole:
                a, b = prints, None
            else:
                stars = list(spanning_stars(np.unique(prints).view(np.uint64)))
                if not stars:
                    continue
                a = np.concatenate([np.full(rest.size, centre) for centre, rest in stars]).view(np.int64)
                b = pa.array(np.concatenate([rest for _, rest in stars]).view(np.int64))
            b = pa.nulls(len(a), pa.int64()) if b is None else b
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), table[0], np.int64)), pa.array(a), b], ["mask", "a", "b"]
            )

    return run


def _buckets(prints: DataFrame, masks: Column) -> DataFrame:
    return (
        prints.select("print", F.explode(masks).alias("mask"))
        .withColumn("bucket", F.col("print").bitwiseAND(F.col("mask")))
        .repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius of each other.

    `prints` has one row per different fingerprint in `print`.
    """
    masks = covering_masks(list(range(64)))
    found = stored(
        _buckets(prints, F.array(*(F.lit(_signed(m)) for m in masks))).mapInArrow(
            _linker(max_bucket), "mask bigint, a bigint, b bigint"
        ),
        "simhash-links",
    )
    links = found.where("b is not null").select("a", "b")
    crowded = found.where("b is null").select("mask", F.col("a").alias("print"))
    if crowded.isEmpty():
        return links
    finer = {
        _signed(m): [_signed(m | f) for f in covering_masks([i for i in range(64) if not m >> i & 1])] for m in masks
    }
    choice = F.create_map(*(x for m, fine in finer.items() for x in (F.lit(m), F.array(*map(F.lit, fine)))))
    again = _buckets(crowded, choice[F.col("mask")]).mapInArrow(_linker(None), "mask bigint, a bigint, b bigint")
    return links.union(again.select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, print (its fingerprint), group and component_id.

    `group` is the same for all documents that links connect, and component_id is the smallest doc_id
    among them.  Null and empty texts share the fingerprint 0 and link like any other.  A null doc_id
    never is the smallest: component_id is null only where no member of the group has an id.
    Repeated rows stay.
    """
    rows = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(docs["text"]).alias("print")),
        "simhash-prints",
    )
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(near_links(prints.select("print")))
    named = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "group").select("print", "group", "component_id")
    return rows.join(groups, "print").select("doc_id", "text_hash", "print", "group", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, with all its columns.

    The one with the smallest doc_id stays; ids come before nulls, and where rows share an id, the hash
    of their text decides.  Of rows with equal id and text one stays.
    """
    members = near_duplicates(docs).groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "copies")
    first = stored(members.groupBy("group").agg(F.min(order).alias("first")).select("first.*"), "simhash-first")
    kept = docs.join(
        first, docs["doc_id"].eqNullSafe(first["doc_id"]) & (F.xxhash64(docs["text"]) == first["text_hash"]), "left_semi"
    )
    return kept if first.where("copies > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])
