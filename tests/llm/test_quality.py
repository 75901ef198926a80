"""Quality rules against a plain version of the counts, and the verdicts on built texts."""

import random
import re

import pytest

from curato.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines)),
        len(repeated),
    )


def prose(rng, n):
    syllables = [a + b for a in "bcdfghklmnprstvw" for b in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_counts_match_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "é ü x\x1cy z", "a b c a b c a b", "a a a a", "x\n x\nx\n\n \nx", "#$ <|> 100% é&"]
    texts += ["".join(rng.choices("ab \n*", k=60)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = df.select("doc_id", quality.quality_measures("text").alias("m")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row.m)[:5] == plain_counts(texts[row.doc_id]), texts[row.doc_id]


@pytest.mark.parametrize("n", [60, 400, 3_000])
def test_verdicts(spark, n):
    rng = random.Random(n)
    texts = {
        "prose": prose(rng, n),
        "repeated": " ".join(["spam and eggs,"] * n),
        "short": prose(rng, 49),
        "encoded": " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(n)),
        None: None,
    }
    df = spark.createDataFrame(list(texts.items()), "source string, text string")
    assert [r.source for r in quality.keep_good(df).collect()] == ["prose"]


def test_long_text_with_a_repetitive_half_is_rejected():
    import zstandard

    rng = random.Random(1)
    numbered = " ".join(f"row {i % 10} value" for i in range(2_000))
    text = (prose(rng, 3_000) + "\n" + numbered).encode()
    _, bad = quality.compression(text, zstandard.ZstdCompressor(level=3))
    assert bad > quality.MAX_BAD_CHUNKS


def test_junk_at_the_end_counts_once():
    import base64

    import zstandard

    rng = random.Random(2)
    compressor = zstandard.ZstdCompressor(level=3)
    good = prose(rng, 5_000).encode()
    junk = base64.b64encode(rng.randbytes(4_096))  # made up for this test
    for size in (4_096, 8_192):
        text = good[:size] + junk[:4_095]
        assert quality.compression(text, compressor)[1] == 4_096 / len(text)
    text = good[:16_384] + junk[:4_096] + good[:10]
    assert 0.19 < quality.compression(text, compressor)[1] < 0.21
    assert quality.compression(good[:10_000], compressor)[1] == 0


def test_columns_and_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, kept string, m string")
    out = quality.keep_good(df)
    assert out.columns == df.columns and out.count() == 0
