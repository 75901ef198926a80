"""Secrets in text: known patterns, and strings in the format of known credentials.

Three patterns find assignments, access keys and long hexadecimal strings.  Examples of
what they find in the whole corpus are labelled with their kind and teach probabilistic
automata, one per kind and alphabet, what such credentials look like.  Every other long token is then
scored by all automata against one learned from ordinary tokens, and counts as a secret
where a credential format explains it better by a margin halfway between the two groups.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from statistics import median
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from curato.llm.automaton import UNSEEN, Automaton
from curato.llm.sampling import sampled

#: Ordinary tokens are taken from about this many documents at most, credentials from all.
TRAIN_DOCS = 20_000
#: Examples that one automaton learns from.
EXAMPLES = 400
#: Longer strings, such as whole files in base64, teach nothing about formats.
LONGEST_EXAMPLE = 200
#: Parts in which the examples of a kind are gathered first.
PARTS = 256

KINDS = ("assign", "access", "hex")
LEARNED = "format"
PLACEHOLDER = "[SECRET]"

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_.=-]{16,}")


# What a string consists of, the narrowest first.
ALPHABETS = [re.compile(rf"[{letters}+/_.=-]*") for letters in ("0-9", "0-9a-f", "a-z", "A-Z", "0-9a-z", "0-9A-Z")]


def alphabet(token: str) -> int:
    return next((i for i, known in enumerate(ALPHABETS) if known.fullmatch(token)), len(ALPHABETS))


class Format:
    """What strings of one kind look like: an automaton for each alphabet that they are written in.

    Keys and numbers share most characters, so one automaton for all would take either for the other."""

    def __init__(self, examples: Sequence[str]):
        groups = defaultdict(list)
        for token in examples:
            groups[alphabet(token)].append(token)
        self.known = {i: (math.log(len(own) / len(examples)), Automaton(own)) for i, own in groups.items()}

    def score(self, token: str, unknown: float) -> float:
        """Log likelihood of a token; `unknown` for an alphabet without examples."""
        share, automaton = self.known.get(alphabet(token), (unknown, None))
        return share + automaton.score(token) if automaton else unknown


class Span(NamedTuple):
    """Where a secret lies, in bytes, and where its credential starts."""

    start: int
    kind: int
    end: int
    value: int


class Formats(NamedTuple):
    credentials: list[Format]
    ordinary: Format | None
    margin: float

    def score(self, token: str) -> float:
        """How much better the likeliest credential format explains a token than ordinary text does."""
        likeliest = max(known.score(token, -math.inf) for known in self.credentials)
        return likeliest - self.ordinary.score(token, math.log(UNSEEN) * (len(token) + 1))

    def is_secret(self, token: str) -> bool:
        return bool(self.credentials) and self.score(token) > self.margin


def base_spans(text: bytes, tokens: list[tuple[int, int]]) -> list[Span]:
    """Matches of the three patterns, in order; `tokens` are the long tokens of the text."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if b"AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    # A run of 24 hexadecimal digits always lies inside one long token.
    for start, end in tokens:
        if end - start >= 24:
            found += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text, start, end)]
    return sorted(found)


def long_tokens(text: bytes) -> list[tuple[int, int]]:
    return [m.span() for m in TOKEN.finditer(text)]


def other_tokens(tokens: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int]]:
    """The tokens that touch none of the spans; both come in order."""
    left, passed, reach = [], 0, 0
    for start, end in tokens:
        while passed < len(spans) and spans[passed].start < end:
            reach = max(reach, spans[passed].end)
            passed += 1
        if reach <= start:
            left.append((start, end))
    return left


def find_secrets(text: bytes, formats: Formats) -> tuple[list[Span], list[Span]]:
    """The pattern matches of a text, and the strings in a credential's format."""
    tokens = long_tokens(text)
    base = base_spans(text, tokens)
    learned = [
        Span(a, len(KINDS), b, a)
        for a, b in other_tokens(tokens, base)
        if formats.is_secret(text[a:b].decode("ascii"))
    ]
    return base, learned


def in_code_points(text: bytes, spans: list[Span]) -> list[str]:
    """The spans as kind:start:end, counted in code points."""
    names = (*KINDS, LEARNED)
    out, at, points = [], 0, 0
    for span in spans:
        points += len(text[at : span.start].decode("utf-8"))
        at = span.start
        out.append(f"{names[span.kind]}:{points}:{points + len(text[span.start : span.end].decode('utf-8'))}")
    return out


EXAMPLE = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("value", T.StringType())])


@F.arrow_udf(T.ArrayType(EXAMPLE))
def _examples(texts: pa.Array, chosen: pa.Array) -> pa.Array:
    """The credentials of every text, and the ordinary tokens of the sampled ones."""
    rows = []
    for text, with_ordinary in zip(texts.cast(pa.binary()).to_pylist(), chosen.to_pylist()):
        text = text or b""
        tokens = long_tokens(text)
        spans = base_spans(text, tokens)
        known = [(s.kind, text[s.value : s.end].decode("ascii")) for s in spans]
        others = other_tokens(tokens, spans) if with_ordinary else []
        ordinary = [(len(KINDS), text[a:b].decode("ascii")) for a, b in others]
        rows.append([{"kind": k, "value": v} for k, v in known + ordinary if len(v) <= LONGEST_EXAMPLE])
    return pa.array(rows, to_arrow_type(T.ArrayType(EXAMPLE)))


def learn_formats(docs: DataFrame, most: int = TRAIN_DOCS) -> Formats:
    """Infers an automaton for each kind of credential, and one for ordinary long tokens.

    Credentials come from all rows, so that rare kinds are learned too.  Where `docs` has more than `most`
    rows, a sample by hash gives the ordinary tokens.  The margin lies halfway between
    the median scores of credentials and ordinary tokens, and a format must at least explain a secret
    better than ordinary text does.  Medians hold even if some ordinary tokens are secrets themselves.
    """
    chosen = sampled(F.col("text"), most, docs.count())
    found = docs.select(F.explode(_examples(docs["text"], chosen)).alias("e")).select("e.*").distinct()
    order = F.struct(F.xxhash64("value").alias("by"), "value")
    # The first examples are spread evenly over the parts, so twice an even share from each part holds them all.
    parts = found.groupBy("kind", F.pmod(F.hash("value"), F.lit(PARTS)).alias("part")).agg(
        F.slice(F.sort_array(F.collect_set(order)), 1, 2 * 20 * EXAMPLES // PARTS).alias("taken")
    )
    taken = parts.groupBy("kind").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("taken"))), 1, 20 * EXAMPLES).alias("taken")
    )
    examples = {r["kind"]: [x["value"] for x in r["taken"]] for r in taken.collect()}
    plain = examples.pop(len(KINDS), [])
    if not examples:
        return Formats([], None, 0.0)
    ordinary = Format(plain[:EXAMPLES])
    credentials = [Format(values[:EXAMPLES]) for _, values in sorted(examples.items())]
    formats = Formats(credentials, ordinary, 0.0)
    typical = [median(map(formats.score, x)) for x in (sum(examples.values(), []), plain) if x]
    return formats._replace(margin=max(0.0, sum(typical) / 2) if plain else typical[0] / 2)


FOUND = T.StructType(
    [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS]
    + [T.StructField("base", T.StringType()), T.StructField("spans", T.StringType())]
)


def scanner(df: DataFrame, formats: Formats):
    """A column function that gives the secrets of a text: counts per pattern, and spans.

    `base` lists the pattern matches and `spans` all secrets, as kind:start:end in code points,
    ordered by start and then kind, joined by commas.  Null texts count as empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(formats)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            base, learned = find_secrets(text or b"", shared.value)
            counts = [sum(s.kind == k for s in base) for k in range(len(KINDS))]
            spans = sorted(base + learned)
            lists = [",".join(in_code_points(text, x)) if x else "" for x in (base, spans)]
            rows.append(dict(zip(FOUND.names, counts + lists)))
        return pa.array(rows, to_arrow_type(FOUND))

    return scan


def redact(text: bytes, spans: list[Span]) -> bytes:
    """The text with each credential replaced by a placeholder; overlapping ones become one."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if start >= at:
            out += [text[at:start], PLACEHOLDER.encode()]
        at = max(at, end)
    return b"".join([*out, text[at:]])


def remove_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every secret in `text` replaced by a placeholder, and n_chars, if there, recounted.

    Null texts stay null, and rows without a secret stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            spans = sum(find_secrets(text, shared.value), []) if text else []
            out.append(redact(text, spans) if spans else text)
        return pa.array(out, pa.binary()).cast(pa.string())

    cleaned = docs.withColumn("text", clean(docs["text"]))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
