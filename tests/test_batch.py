"""One run's exhibition batch against a plain-Python join of the parsed
feeds: listing rows kept when detail feeds fail, summary values preferred
when present, place coordinates, region resolution and price lists."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import norm

from curato.functions.columns import OTHER_REGION
from curato.plans import reports as R
from curato.plans.batch import Feeds, batch_exhibitions, price_lists
from curato.sources import feeds as P

REGION_ORDER = (
    ("서울", ("서울", "종로", "중구", "용산", "강남", "서초", "송파", "마포", "영등포", "이태원")),
    ("경기", ("경기", "수원", "성남", "용인", "고양", "부천", "안양", "화성", "일산")),
    ("인천", ("인천",)), ("부산", ("부산",)), ("대구", ("대구",)), ("대전", ("대전",)), ("광주", ("광주",)),
    ("울산", ("울산",)), ("세종", ("세종",)), ("강원", ("강원", "춘천", "강릉")), ("충북", ("충북", "청주")),
    ("충남", ("충남", "천안", "태안")), ("전북", ("전북", "전주", "남원")), ("전남", ("전남", "여수", "순천")),
    ("경북", ("경북", "포항", "경주")), ("경남", ("경남", "창원", "김해")), ("제주", ("제주",)),
)


def tag(text):
    if not text:
        return None
    for region, words in REGION_ORDER:
        if any(w in text for w in words):
            return region
    return None


def picked(s, listing):
    return s if s is not None and s != "" else listing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_matches_plain_python_join(spark, data_root, folder):
    feeds = Feeds.read(spark, str(data_root / folder))
    listing = P.read_listing(feeds.listing_pages).collect()
    summaries = {(r["run_id"], r["exhibition_id"]): r for r in P.read_summaries(feeds.summary_feed).collect()}
    places = {(r["run_id"], r["place_code"]): r for r in P.read_places(feeds.place_feed).collect()}
    lists = {(r["run_id"], r["exhibition_id"]): r["prices_raw"] for r in price_lists(feeds).collect()}

    expected = {}
    for row in listing:
        k = (row["run_id"], row["exhibition_id"])
        s = summaries.get(k)
        p = places.get((row["run_id"], s["place_code"])) if s is not None and s["place_code"] else None
        venue = picked(s["venue"] if s else None, row["venue"])
        address = p["address"] if p else None
        location = row["location"]
        if address:
            location = tag(address)
        if not location and venue:
            location = tag(venue)
        expected[k] = {
            "title": picked(s["title"] if s else None, row["title"]),
            "venue": venue,
            "location": location,
            "address": address,
            "latitude": p["latitude"] if p else None,
            "start_date": picked(s["start_date"] if s else None, row["start_date"]),
            "genre": s["genre"] if s else None,
            "week_rank": s["week_rank"] if s else None,
            "rank": picked(s["rank"] if s else None, row["rank"]),
            "image_url": picked(s["image_url"] if s else None, row["image_url"]),
            "prices_raw": norm(lists.get(k)),
        }

    batch = batch_exhibitions(feeds).collect()
    got = {(r["run_id"], r["exhibition_id"]): {c: (norm(r[c]) if c == "prices_raw" else r[c]) for c in expected[
        (r["run_id"], r["exhibition_id"])]} for r in batch}
    assert len(batch) == len(got) == len(listing)
    assert got == expected
    assert all(r["is_active"] for r in batch)

    counts = {(r["run_id"], r["region"]): r["exhibitions"] for r in R.batch_region_counts(batch_exhibitions(feeds)).collect()}
    want = Counter((k[0], v["location"] or OTHER_REGION) for k, v in expected.items())
    assert counts == dict(want)
