"""Source divergence against a plain version that counts all terms. The documents are made up."""

import random
import re
from collections import Counter, defaultdict

from curato.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, rank int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows):
    unit, counts, documents, groups = 10**9, defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + unit * (count[t] + 1) // (size + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = {o: sum((own[s][t] - q) ** 2 // q for t, q in own[o].items()) for o in sources - {s}}
            terms = {t: (own[s][t] - q) ** 2 // q for t, q in whole.items() if counts[lang, s][t] and own[s][t] > q}
            for part, values, most in (("pair", pairs, None), ("term", terms, 200)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                found |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return found


def check(spark, rows):
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = plain(rows)
    assert len(got) == len(want) and set(got) == want
    return want


def test_equals_plain_version(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abÉß漢") for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17]))) for _ in range(300)]
    rows = [
        (i, rng.choice(" \n-,1").join(rng.choices(words, k=rng.randrange(40))).title(), rng.choice(["x", "y"]), f"s{rng.randrange(5)}", 0)
        for i in range(200)
    ]
    assert {part for _, _, part, *_ in check(spark, rows)} == {"pair", "term"}


def test_odd_rows(spark):
    long_term = "字" * 3_000
    rows = [
        (1, None, None, None, None), (2, "", "x", None, 1), (3, "rare Words", "x", "a", 1), (3, "rare Words", "x", "a", 1),
        (4, f"{long_term} words", "x", "b", 1), (5, f"{long_term}! words", "x", "b", 1), (6, f"{long_term}\x00words", "x", None, 1),
        (7, f"{long_term}x", "x", "b", 1), (8, "alone", "one source", "a", 1), (9, "12 34 --", "x", "c", 1),
    ]
    found = check(spark, rows)
    assert ("x", "b", "term", long_term) in {row[:4] for row in found}
    assert ("x", "a", "pair", "c") in {row[:4] for row in found}


def test_empty_table(spark):
    assert check(spark, []) == set()


def test_prefixes_drop_rare_terms_and_keep_shared_stems(spark):
    docs = [(i, text, "x", "a", 0) for i, text in enumerate(["abcdefghA abcdefgh", "abcdefghB abcdefgh", "abcdefghC abcdefgh"])]
    blocks = spark.createDataFrame(docs, SCHEMA).select("lang", "source", "text").mapInArrow(divergence._to_blocks, divergence._BLOCK_SCHEMA)
    assert [bytes(r.term) for r in divergence.frequent_terms(blocks).collect()] == [b"abcdefgh"]
