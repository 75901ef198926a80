"""Quality rules: counts over the words and lines of a text, and limits on how
far it compresses.

Text that repeats itself compresses too well, and random or encoded text hardly
at all.  How far ordinary prose compresses depends on its length, because a
longer text offers more earlier text to refer to, so every band of lengths has
its own limits.  They apply to the whole text and to its chunks of a fixed size,
which show a bad stretch that a long text would hide.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Band(NamedTuple):
    """Limits of original bytes / compressed bytes for texts below `below` bytes."""

    below: float
    lowest: float
    highest: float


BANDS = (
    Band(400, 1.10, 2.20),
    Band(800, 1.20, 2.30),
    Band(1_600, 1.35, 2.40),
    Band(3_200, 1.50, 2.50),
    Band(6_400, 1.60, 2.55),
    Band(12_800, 1.65, 2.60),
    Band(25_600, 1.70, 2.70),
    Band(float("inf"), 1.70, 3.00),
)
CHUNK_BYTES = 4_096
CHUNK_BAND = Band(CHUNK_BYTES + 1, 1.35, 2.60)
MAX_BAD_CHUNKS = 0.25

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField(name, T.DoubleType()) for name in ("ratio", "bad_chunks")]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def band_of(size: int) -> Band:
    return next(band for band in BANDS if size < band.below)


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The ratio of the whole text, and the share of its bytes in chunks outside the chunk limits.

    The last chunk ends with the text and may overlap the one before; texts shorter than a chunk have none.
    """
    if not text:
        return 0.0, 0.0
    ratio = len(text) / len(compressor.compress(text))
    starts = list(range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(text) % CHUNK_BYTES:
        starts.append(len(text) - CHUNK_BYTES)
    bad, end = 0, 0
    for start in starts:
        chunk = CHUNK_BYTES / len(compressor.compress(text[start : start + CHUNK_BYTES]))
        if not CHUNK_BAND.lowest <= chunk <= CHUNK_BAND.highest:
            bad += start + CHUNK_BYTES - max(start, end)
            end = start + CHUNK_BYTES
    return ratio, bad / len(text)


def measure(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    """The measures of one text, in the order of `MEASURES`."""
    words = text.split()
    repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio, bad_chunks = compression(text, compressor)
    band = band_of(len(text))
    return (
        len(words),
        len(text.translate(None, SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines(text),
        repeated,
        ratio,
        bad_chunks,
        base_failed,
        not base_failed and band.lowest <= ratio <= band.highest and bad_chunks <= MAX_BAD_CHUNKS,
    )


@F.arrow_udf(MEASURES)
def _measures(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=False)
    rows = [measure(text or b"", compressor) for text in texts.cast(pa.binary()).to_pylist()]
    return pa.array([dict(zip(MEASURES.names, row)) for row in rows], to_arrow_type(MEASURES))


def quality_measures(text: Column | str) -> Column:
    """The measures and the verdict of a text column, as one struct.

    A null text counts as empty; it has no words, so it fails the base rules.
    """
    return _measures(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose `text` passes every rule, with all their columns.

    Null and empty texts fail.  Equal rows get equal verdicts, and an empty table stays empty.
    """
    return docs.where(quality_measures(docs["text"])["kept"])
