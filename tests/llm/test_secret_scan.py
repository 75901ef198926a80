"""Secret scans against the plain patterns, and learned formats.  All credentials here are made up."""

import random
import re
import string
import time

from curato.llm import secret_scan
from curato.llm.automaton import Automaton

ASSIGN = re.compile(
    r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def made_up(rng):
    """Texts with invented credentials among ordinary long words."""
    def digits(n):
        return "".join(rng.choices("0123456789abcdef", k=n))

    def word():
        return "".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 12)))

    forms = [
        lambda: f'token = "{digits(40)}"', lambda: f"API_KEY:{digits(32)}", lambda: digits(24), lambda: digits(23),
        lambda: "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16)), lambda: "AKIA12",
        lambda: "Passwd='abc' ſecret=longenough tokenvalue=x", lambda: "ü secret : hunter2secret=abcdefg",
    ]
    return [" ".join(rng.choice(forms)() if rng.random() < 0.2 else word() for _ in range(40)) for _ in range(150)]


def test_scan(spark):
    rng = random.Random(8)
    hidden = "".join(rng.choices("0123456789abcdef", k=22))
    texts = [None, "", "é" * 30 + " " + hidden + " end", *made_up(rng)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    formats = secret_scan.learn_formats(df)
    rows = {r.doc_id: r.s for r in df.select("doc_id", secret_scan.scanner(df, formats)("text").alias("s")).collect()}
    for i, text in enumerate(texts):
        assert rows[i].base == plain_spans(text)
        assert set(filter(None, rows[i].base.split(","))) <= set(rows[i].spans.split(","))
        assert rows[i].n_assign == rows[i].base.count("assign")
    assert rows[2].spans == "format:31:53"
    added = sum(r.spans.count("format") for r in rows.values())
    short = sum(len(re.findall(r"(?<![0-9a-f])[0-9a-f]{23}(?![0-9a-f])", t or "")) for t in texts)
    assert added >= 0.8 * short

    clean = secret_scan.remove_secrets(df.selectExpr("doc_id", "text", "1 as n_chars", "'x' as spans"))
    assert clean.columns == ["doc_id", "text", "n_chars", "spans"]
    for row in clean.collect():
        assert (row.text is None) == (row.doc_id == 0)
        assert not row.text or (hidden not in row.text and "hunter2" not in row.text and row.n_chars == len(row.text))


def test_rare_kinds_are_learned_from_all_documents(spark):
    rng = random.Random(9)
    texts = [f"plain-document-number-{i:06d}" for i in range(2_000)]
    for i in (300, 900, 1_500):
        texts[i] += " AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    formats = secret_scan.learn_formats(df, most=20)
    assert len(formats.credentials) == 1
    assert formats.is_secret("AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=15)))


def test_without_credentials(spark):
    df = spark.createDataFrame([(1, "nothing to see here")], "doc_id bigint, text string")
    assert secret_scan.remove_secrets(df).first().text == "nothing to see here"
    assert secret_scan.remove_secrets(df.limit(0)).count() == 0


def test_automaton_learns_a_prefix_and_a_loop():
    rng = random.Random(1)
    examples = ["id-" + "".join(rng.choices("01", k=rng.randint(8, 16))) for _ in range(300)]
    learned = Automaton(examples)
    assert len(learned.passed) < 10
    assert learned.score("id-0110100110010110") > learned.score("0110-id0110100110") + 1
    assert learned.score("id-0110") > learned.score("zz-zzzz") + 3


def test_numbers_are_no_keys_and_formats_keep_their_alphabet(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(600):
        key, card = "".join(rng.choices("0123456789abcdef", k=40)), "".join(rng.choices(string.digits, k=16))
        texts.append(f"token={key} paid by {card} for an-ordinary-long-word")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    formats = secret_scan.learn_formats(df)
    found = [formats.is_secret("".join(rng.choices(letters, k=20))) for letters in ("0123456789abcdef",) * 50 + (string.digits,) * 50]
    assert sum(found[:50]) >= 48 and not any(found[50:])
    assert not formats.is_secret("another-ordinary-word")


def test_very_long_credentials_are_found_but_teach_nothing(spark):
    rng = random.Random(3)
    texts = ["token=" + "".join(rng.choices(string.ascii_letters + "+/", k=20_000)) for _ in range(400)] + ["secret=abcdef123456"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    started = time.perf_counter()
    formats = secret_scan.learn_formats(df)
    assert time.perf_counter() - started < 30
    assert secret_scan.find_secrets(texts[0].encode(), formats)[0][0].end == 20_006
