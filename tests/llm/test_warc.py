"""Web archives written and read back, against digests worked out in plain Python."""

import base64
import gzip
import hashlib

from curato.llm import warc


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    rows = [(i, f"http://www.site{i % 7}.example.org:80/a/{i % 5}?q={i}#top", f"<p>é {i % 20}</p>\r\n\r\n{i % 3}") for i in range(200)]
    rows += [(200, None, None), (201, "http://x y\r\nz/ü", ""), (202, "", "long " * 100_000), (5, *rows[5][1:]), (None, "a.b", "only"),
             (None, "a.b", "<p>é 1</p>\r\n\r\n1")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("offset", warc.F.lit("x"))
    got = warc.archive_and_read_back(pages).collect()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, _, html in rows:
        own = first.get(html or "")
        held = page_id == own
        want.append((page_id, len((html or "").encode()), digest(html), "response" if held else "revisit", None if held else own))
    key = lambda row: tuple(map(str, row))
    assert sorted([(r.page_id, *r[2:]) for r in got], key=key) == sorted(want, key=key)


def test_hosts_are_reversed_and_missing_keys_find_nothing(spark):
    pages = spark.createDataFrame([(7, "https://me@WWW.Example.org:8080/a?b#c", "x")], "page_id bigint, url string, html string")
    archive = warc.write_archive(pages)
    capture = archive.captures.first()
    assert capture.key == "org,example,www)/a?b " + "7".zfill(20)
    with open(capture.archive.removeprefix("file:"), "rb") as file:
        assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    keys = spark.createDataFrame([("a",), ("org,example,www)/a?bc",), ("z",), (None,)], "key string")
    assert warc.find_captures(archive, keys).count() == 0


def test_search_by_url_path_and_domain(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    urls = [f"http://{host}.org/{path}" for host in ("a.site", "b.site", "other") for path in ("", "x", "x/1", "x/2", "xy")] * 4
    pages = spark.createDataFrame([(i, url, url) for i, url in enumerate(urls)] + [(None, urls[1], "z")], "page_id bigint, url string, html string")
    archive = warc.write_archive(pages)

    def found(key):
        keys = spark.range(1).select(key.alias("key"))
        return sorted(row.url for row in warc.read_records(warc.find_captures(archive, keys)).collect())

    assert found(warc.url_key(warc.F.lit("https://A.site.org:80/x#top"))) == ["http://a.site.org/x"] * 5
    assert found(warc.F.lit("org,site,b)/x/")) == sorted(["http://b.site.org/x/1", "http://b.site.org/x/2"] * 4)
    assert found(warc.F.lit("org,site,")) == sorted([url for url in urls if ".site." in url] + [urls[1]])
    assert found(warc.F.lit("")) == sorted([*urls, urls[1]])


def test_pages_without_an_id_have_records_of_their_own():
    heads = {warc.record(None, "a", b"", None).split(b"\r\n")[2] for _ in range(2)}
    assert len(heads) == 2
    assert warc.parse_record(warc.record(None, "a", b"x", None))["page_id"] is None


def test_no_pages(spark):
    assert warc.archive_and_read_back(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
