"""How far the sources of a language differ in their choice of terms.

Terms that are rare in a language say nothing about its sources, so only those in `LEAST_DOCUMENTS` or more of its
documents are kept.  They are found by their prefixes: prefixes of a few bytes are counted by documents first, and
only those in enough documents are extended, to twice the length at each level, until the terms are complete.  A
rare term is thus dropped by a short prefix, before its occurrences are counted by source.

Texts are read once.  Each batch of documents becomes one row per language that numbers its terms and holds
which document has which, and all levels work on these rows.  Numbers are packed into binary values, which
Spark moves as a whole.

Shares are whole numbers in parts of `UNIT`, and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.llm.storage import stored

LEAST_DOCUMENTS = 3
#: Bytes of the first prefixes; each level doubles them.
FIRST_BYTES = 8
UNIT = 1_000_000_000
TOP_TERMS = 200
#: Text that becomes one block.
BLOCK_BYTES = 6_000_000
#: Cells of a term by source table worked on at once.
CELLS = 1_000_000

# Terms are runs of ASCII letters and of all characters beyond ASCII; A to Z are lower-cased, every other byte separates.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_BLOCK = ("lang", "terms", "docs", "doc_terms", "sources", "by_source")
_BLOCK_SCHEMA = "lang string, terms binary, docs binary, doc_terms binary, sources array<string>, by_source binary"


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values of `keys` in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different terms of the texts, and for every occurrence the text and the term that it is."""
    _, offsets, data = texts.buffers()
    spaced = (data.to_pybytes() if data else b"").translate(LETTERS)
    lists = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(spaced), offset=texts.offset))
    coded = lists.flatten().dictionary_encode()
    docs, codes = pc.list_parent_indices(lists).to_numpy().astype(np.int32), coded.indices.to_numpy()
    # Separators at the ends of a text leave an empty string.
    if (blank := pc.index(coded.dictionary, "").as_py()) >= 0:
        docs, codes = docs[codes != blank], codes[codes != blank]
        codes = codes - (codes > blank)
    return coded.dictionary.filter(pc.not_equal(coded.dictionary, "")).view(pa.binary()), docs, codes


def in_parts(rows: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """`rows` in slices with about `most` bytes of text."""
    part = np.cumsum(pc.binary_length(rows.column("text")).to_numpy()) // most
    starts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(rows)]
    return (rows.slice(start, end - start) for start, end in zip(starts, starts[1:]))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and language: the terms, the pairs of a document and a term, and occurrences by source and term."""
    for batch in batches:
        langs = batch.column("lang")
        for lang, rows in ((own, part) for own in pc.unique(langs) for part in in_parts(batch.filter(pc.equal(langs, own)), BLOCK_BYTES)):
            terms, docs, codes = tokenise(rows.column("text"))
            size = max(1, len(terms))
            pairs, _ = counted(docs.astype(np.int64) * size + codes)
            sources = rows.column("source").dictionary_encode()
            groups, counts = counted(codes.astype(np.int64) * len(rows) + sources.indices.to_numpy()[docs])
            by_source = np.stack([groups // len(rows), groups % len(rows), counts]).astype(np.int32)
            numbers = ((pairs // size).astype(np.int32), (pairs % size).astype(np.int32))
            columns = (lang.as_py(), b" ".join(terms.to_pylist()), *(n.tobytes() for n in numbers), sources.dictionary.to_pylist(), by_source.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([column]) for column in columns], _BLOCK)
        # Workers live on, and the next stages need the memory.
        pa.default_memory_pool().release_unused()


def _terms(joined: pa.BinaryScalar) -> pa.Array:
    return pa.array(joined.as_py().split(b" ") if len(joined.as_py()) else [], pa.binary())


def _prefix_counter(last: int, length: int) -> Callable:
    """Per block, in how many documents each prefix occurs, of terms with `last` bytes or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lang, terms = batch.column("lang")[i], _terms(batch.column("terms")[i])
                docs, codes = (np.frombuffer(batch.column(name)[i].as_py(), np.int32) for name in ("docs", "doc_terms"))
                long = pc.greater_equal(pc.binary_length(terms), last)
                prefixes = pc.binary_slice(terms.filter(long), 0, length).dictionary_encode()
                number = np.full(len(terms), -1, np.int64)
                number[long.to_numpy(zero_copy_only=False)] = prefixes.indices.to_numpy()
                wanted = number[codes] >= 0
                size = max(1, len(prefixes.dictionary))
                pairs, _ = counted(docs[wanted].astype(np.int64) * size + number[codes[wanted]])
                counts = np.bincount(pairs % size, minlength=len(prefixes.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(counts)), prefixes.dictionary, pa.array(counts)], ["lang", "term", "docs"]
                )

    return run


def pack(rows: np.ndarray, size: int, places: np.ndarray, counts: np.ndarray) -> pa.Array:
    """`size` binary values, each with the pairs of a place and a count whose number in `rows` is its own; `rows` is sorted."""
    ends = 16 * np.cumsum(np.bincount(rows, minlength=size))
    data = np.stack([places, counts], axis=1).astype(np.int64)
    return pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and count of every pair."""
    pairs = np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, 2)
    return np.repeat(np.arange(len(column)), pc.binary_length(column).to_numpy() // 16), pairs[:, 0], pairs[:, 1]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and term, how often each source has it; sources go by their place in `names`."""
    for batch in batches:
        for i in range(len(batch)):
            terms, names = _terms(batch.column("terms")[i]), batch.column("names")[i].values
            codes, sources, counts = np.frombuffer(batch.column("by_source")[i].as_py(), np.int32).reshape(3, -1)
            places = pc.index_in(batch.column("sources")[i].values, names).to_numpy(zero_copy_only=False)
            own = pack(codes, len(terms), places[sources], counts)
            yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("lang")[i], len(terms)), terms, own], ["lang", "term", "own"])


def _added(rows: pa.Table, starts: np.ndarray) -> pa.Table:
    """One row for each run of rows that begins at `starts`, with its counts added up by place."""
    row, places, counts = unpack(rows["own"].combine_chunks())
    run = np.searchsorted(starts, row, side="right") - 1
    order = np.lexsort((places, run))
    run, places, counts = run[order], places[order], counts[order]
    first = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (places[1:] != places[:-1])))
    own = pack(run[first], len(starts), places[first], np.add.reduceat(counts, first))
    return rows.take(pa.array(starts)).set_column(2, "own", own)


def _by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per term of rows sorted by language and term; of a term with many rows, only the sums are held."""

    def unpacked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows):
            row, places, counts = unpack(rows["own"].combine_chunks())
            starts = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(column)) for column in (places, counts)]
            yield pa.RecordBatch.from_arrays(
                [rows["lang"].combine_chunks(), rows["term"].combine_chunks(), pa.array(np.add.reduceat(counts, starts[:-1])), *lists],
                ["lang", "term", "n", "places", "counts"],
            )

    held = None
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            changed = [pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy() for name in ("lang", "term")]
            rows = _added(rows, np.append(0, np.flatnonzero(changed[0] | changed[1]) + 1))
            held = rows.slice(len(rows) - 1)
            yield from unpacked(rows.slice(0, len(rows) - 1))
    if held is not None:
        yield from unpacked(held)


def frequent_terms(blocks: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms in `least` or more documents of their language: lang, term (bytes)."""
    complete, longer, last, length = [], None, 0, FIRST_BYTES
    columns = blocks.select("lang", "terms", "docs", "doc_terms")
    while True:
        found = columns.mapInArrow(_prefix_counter(last, length), "lang string, term binary, docs bigint")
        if longer is not None:
            found = found.withColumn("start", F.substring("term", 1, last)).join(longer, ["lang", "start"], "left_semi")
        level = stored(found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least), "prefixes")
        # A prefix that fills the level may go on; a shorter one is a whole term.
        complete.append(level.where(F.octet_length("term") < length).select("lang", "term"))
        longer = level.where(F.octet_length("term") == length).select("lang", F.col("term").alias("start"))
        if longer.isEmpty():
            return reduce(DataFrame.union, complete)
        last, length = length, 2 * length


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smoothed shares in parts of `UNIT`, rounded down, and one more; `sizes` include the number of kept terms.

    A long division, in steps that fit into whole numbers."""
    rest, value = counts + 1, 0
    for _ in range(3):
        rest = rest * 1_000
        value, rest = value * 1_000 + rest // sizes, rest % sizes
    return value + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over the second one, rounded down."""
    return (p - q) * (p - q) // q


def _top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms that a source uses more than its language as a whole, the first `TOP_TERMS` of each source in a batch."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            row, terms = pc.list_parent_indices(rows.column("places")).to_numpy(), rows.column("terms")[0].as_py()
            places = rows.column("places").flatten().to_numpy()
            sizes = rows.column("sizes")[0].values.to_numpy()
            p = shares(rows.column("counts").flatten().to_numpy(), sizes[places] + terms)
            q = shares(rows.column("n").to_numpy(), rows.column("size").to_numpy() + terms)[row]
            above = np.flatnonzero(p > q)
            row, places, value = row[above], places[above], excess(p[above], q[above])
            by_term = np.argsort(np.argsort(np.array(rows.column("term").to_pylist(), object), kind="stable"), kind="stable")
            order = np.lexsort((by_term[row], -value, places))
            row, places, value = row[order], places[order], value[order]
            first = np.arange(len(places)) - np.searchsorted(places, places) < TOP_TERMS
            columns = (pa.repeat(lang, int(first.sum())), pa.array(places[first]), rows.column("term").take(pa.array(row[first])), pa.array(value[first]))
            yield pa.RecordBatch.from_arrays(list(columns), ["lang", "place", "term", "value"])


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms of the excess of each source's share over each other's.

    `sizes` has the size of each source of the language, by place; `places` and `counts` have those with the term.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            sizes = rows.column("sizes")[0].values.to_numpy() + rows.column("terms")[0].as_py()
            total = sums.setdefault(lang.as_py(), np.zeros((len(sizes), len(sizes)), np.int64))
            step = max(1, CELLS // len(sizes))
            for start in range(0, len(rows), step):
                part = rows.slice(start, step)
                table = np.tile(shares(np.zeros_like(sizes), sizes), (len(part), 1))
                places = part.column("places").flatten().to_numpy()
                counts = part.column("counts").flatten().to_numpy()
                table[pc.list_parent_indices(part.column("places")).to_numpy(), places] = shares(counts, sizes[places])
                for place in range(len(sizes)):
                    total[place] += excess(table[:, place, None], table).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, total.size), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())],
            ["lang", "place", "other", "value"],
        )


def term_counts(blocks: DataFrame, kept: DataFrame, names: DataFrame) -> DataFrame:
    """Occurrences of the kept terms: lang, term, n, and places and counts of the sources that have it."""
    found = blocks.drop("docs", "doc_terms").join(names, "lang").mapInArrow(_occurrences, "lang string, term binary, own binary")
    return (
        found.repartition("lang", "term")
        .join(kept, ["lang", "term"], "left_semi")
        .sortWithinPartitions("lang", "term")
        .mapInArrow(_by_term, "lang string, term binary, n bigint, places array<bigint>, counts array<bigint>")
    )


def source_divergence(docs: DataFrame) -> DataFrame:
    """Differences of every source: lang, source, part, item, value and rank.

    `docs` has text, lang and source, where null counts as ''; every row is a document.  Part 'pair' compares
    a source with each other one of the language, over all kept terms.  Part 'term' has the `TOP_TERMS` terms that
    the source uses most beyond the language as a whole.  Ranks go by value, then by item.  A source whose
    language keeps no term has pairs of value 0 and no terms; a language with one source has no pairs.  Texts of any
    length are read whole.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    blocks = stored(docs.mapInArrow(_to_blocks, _BLOCK_SCHEMA), "divergence-blocks")
    kept = stored(frequent_terms(blocks), "divergence-terms")
    by_name = Window.partitionBy("lang").orderBy("source")
    places = stored(
        blocks.select("lang", F.explode("sources").alias("source")).distinct().withColumn("place", F.row_number().over(by_name) - 1),
        "divergence-sources",
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "source")))["source"]
    counts = stored(term_counts(blocks, kept, places.groupBy("lang").agg(in_order.alias("names"))), "divergence-counts")

    zero = F.lit(0).cast("bigint")
    each = F.explode(F.arrays_zip("places", "counts")).alias("o")
    sizes = counts.select("lang", each).groupBy("lang", F.col("o.places").alias("place")).agg(F.sum("o.counts").alias("size"))
    by_place = F.array_sort(F.collect_list(F.struct("place", F.coalesce("size", zero).alias("size"))))["size"]
    langs = places.join(sizes, ["lang", "place"], "left").groupBy("lang").agg(F.sum("size").alias("size"), by_place.alias("sizes"))
    langs = stored(langs.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang"), "divergence-languages")
    profiles = counts.join(langs, "lang")

    sums = profiles.select("lang", "places", "counts", "sizes", "terms").mapInArrow(
        _pair_sums, "lang string, place bigint, other bigint, value bigint"
    )
    sums = sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    others = places.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = places.join(others, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value")
    )
    terms = profiles.mapInArrow(_top_terms, "lang string, place bigint, term binary, value bigint").join(places, ["lang", "place"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs, terms = (df.withColumn("rank", F.row_number().over(ranked)) for df in (pairs, terms))
    return pairs.union(terms.where(F.col("rank") <= TOP_TERMS))
