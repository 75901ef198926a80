"""Web archives: WARC files with a two-level capture index.

Pages are written as compressed WARC records, each a gzip member of its own, so that one record can be
read without the rest of its file.  A page whose payload equals an earlier page's becomes a `revisit`
record that names it.

The index sorts captures by a key that starts with the reversed host (`org,example,www)/path`), so
that the pages of a site lie together and a search can be for a page, a path, a host or a whole domain.  It is
cut into compressed blocks, and each index file has a sparse directory with the first key of every block.
A search looks for the index file, then in its directory, then in the blocks that can hold its captures.

Files are written by tasks under names of their own.  Only those of tasks that succeeded are listed in the
tables of an archive, so a lost executor or a repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import islice, takewhile
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm.spread import attach
from curato.llm.storage import stored
from curato.session import new_workspace

#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 2_000
CAPTURES = "key string, archive string, offset bigint, length bigint"
COLUMNS = ["key", "archive", "offset", "length"]
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE = re.compile("<urn:page:(-?[0-9]+)>")
PRINTABLE = "".join(map(chr, range(33, 127)))


class Archive(NamedTuple):
    captures: DataFrame
    """Where each record lies: key, archive, offset and length."""
    index: DataFrame
    """One row per index file: its first key, path, and the offset and length of its directory."""


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a Hadoop path or URI, and the path in it."""
    path = re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", path))
    return FileSystem.from_uri(path)


def url_key(url: Column) -> Column:
    """The key of a url: reversed host, path and query, and a space, which ends it.

    Scheme, user, port and fragment don't count.  Null urls count as empty.
    """
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "+")
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(clean, parts, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(clean, parts, 2), F.lit(" "))


def capture_key(url: Column, page_id: Column) -> Column:
    """The sort key of a capture: the url's key, then the page's id."""
    return F.concat(url_key(url), F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("-")))


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A WARC record; with `original`, a revisit of that page, which leaves the payload out.

    The record of a page without an id gets a random one of its own.
    """
    head = HTTP_HEAD % len(payload)
    block = head if original is not None else head + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn if page_id is None else f'urn:page:{page_id}'}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=PRINTABLE)
    if original is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{original}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's page, payload size and digest, type, and the page that it revisits."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    page, original = (PAGE.fullmatch(fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page[1]) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else base32_sha1(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": int(original[1]) if original else None,
    }


def _new_file(folder: str, ending: str) -> tuple[str, BinaryIO]:
    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", store.open_output_stream(f"{inner}/{name}", compression=None)


def _archive_writer(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset = None, None, 0
        for batch in batches:
            if out is None:
                path, out = _new_file(folder, ".warc.gz")
            places = []
            for i in range(batch.num_rows):
                key, page_id, url, payload, original = (column[i].as_py() for column in batch.columns)
                data = gzip.compress(record(page_id, url, payload or b"", original), 4, mtime=0)
                out.write(data)
                places.append((key, path, offset, len(data)))
                offset += len(data)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*places)], COLUMNS)
        if out is not None:
            out.close()

    return write


def _index_writer(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset, directory, held = None, None, 0, [], []

        def close_block() -> None:
            nonlocal offset
            data = gzip.compress(json.dumps(held).encode(), 6, mtime=0)
            out.write(data)
            directory.append((held[0][0], offset, len(data)))
            offset += len(data)
            held.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, out = _new_file(folder, ".index")
                held.append(row)
                if len(held) == BLOCK_CAPTURES:
                    close_block()
        if out is None:
            return
        if held:
            close_block()
        data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
        out.write(data)
        out.close()
        yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "path": path, "offset": offset, "length": len(data)}])

    return write


def write_archive(pages: DataFrame) -> Archive:
    """Writes a record per row of `pages` (page_id, url, html) to WARC files in the shared folder, and their index.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal payloads the one with the smallest
    page_id holds it and the others revisit it.  Repeated rows with that id all hold it.  A null page_id never is
    the smallest; payloads that only pages without an id have are held by each of them.
    """
    folder = new_workspace(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha", F.sha2("payload", 256))
    firsts = rows.groupBy("sha").agg(F.min("page_id").alias("first_id"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    decided = attach(rows, firsts, ["sha"], F.struct("page_id", "url")).select(
        capture_key(F.col("url"), F.col("page_id")).alias("key"), "page_id", "url", "payload", original.alias("original")
    )
    captures = stored(decided.mapInArrow(_archive_writer(folder), CAPTURES), "warc-captures")
    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return Archive(captures, stored(ordered.mapInArrow(_index_writer(folder), CAPTURES.replace("archive", "path")), "warc-index"))


class IndexFile:
    """An index file whose directory is in memory and whose blocks are read when needed."""

    def __init__(self, path: str, offset: int, length: int):
        store, inner = open_store(path)
        self.file = store.open_input_file(inner)
        self.directory = self._read(offset, length)
        self.firsts = [entry[0] for entry in self.directory]
        self.place, self.block = None, []

    def _read(self, offset: int, length: int) -> list:
        self.file.seek(offset)
        return json.loads(gzip.decompress(self.file.read(length)))

    def find(self, start: str) -> Iterator[list]:
        """All captures whose key begins with `start`, a list for each block that holds some."""
        place = max(0, bisect_left(self.firsts, start) - 1)
        while place < len(self.firsts) and (self.firsts[place] < start or self.firsts[place].startswith(start)):
            if place != self.place:
                self.place, self.block = place, self._read(*self.directory[place][1:])
            first = bisect_left(self.block, start, key=lambda x: x[0])
            if found := list(takewhile(lambda x: x[0].startswith(start), islice(self.block, first, None))):
                yield found
            place += 1


def find_captures(archive: Archive, keys: DataFrame) -> DataFrame:
    """The captures whose key begins with a `key` of `keys`, found through the index.

    A whole capture key finds one page, `url_key` all captures of a url, `org,example,www)/a/` those below a path,
    and `org,example` those of a domain and of hosts that begin like it.  A capture is returned once for each different
    key that finds it; null keys find nothing.  The index files' first keys are handed to all tasks: one per index
    file, however many captures there are.
    """
    files = [tuple(row) for row in archive.index.orderBy("key").collect()]
    firsts = [row[0] for row in files]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, index, found = None, None, []
        for batch in batches:
            for key in batch.column("key").to_pylist():
                at = max(0, bisect_left(firsts, key) - 1)
                while at < len(firsts) and (firsts[at] < key or firsts[at].startswith(key)):
                    if at != place:
                        place, index = at, IndexFile(*files[at][1:])
                    for captures in index.find(key):
                        found += captures
                        if len(found) >= BLOCK_CAPTURES:
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], COLUMNS)
                            found = []
                    at += 1
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], COLUMNS)

    wanted = keys.select("key").where("key is not null").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return wanted.mapInArrow(search, CAPTURES)


def read_records(captures: DataFrame) -> DataFrame:
    """Reads and parses the records at `captures`, each by a read of its own range.

    Sizes and digests of responses are taken from the payloads themselves, those of revisits from their headers.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                if row["archive"] != path:
                    path = row["archive"]
                    store, inner = open_store(path)
                    file = store.open_input_file(inner)
                file.seek(row["offset"])
                records.append(parse_record(gzip.decompress(file.read(row["length"]))))
            yield pa.RecordBatch.from_pylist(records, schema=schema)

    ordered = captures.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORDS)


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Archives `pages`, then finds every one of them through the index and reads its record."""
    archive = write_archive(pages)
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return read_records(find_captures(archive, keys))
