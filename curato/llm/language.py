"""Language identification: known words first, then ever shorter character n-grams.

A known word adds its log frequency in each language.  A word that no language is
known to use is scored by the longest of its character n-grams that are known.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from curato.llm.sampling import HASHES, hash_limit

#: The model is fitted on about this many labelled documents of each language at most.
TRAIN_DOCS = 3_000
#: Words that the model keeps for each language, the most frequent first.
WORDS = 30_000
LONGEST = 5
UNKNOWN = "und"
#: Scores of words kept in a task's memory.
CACHED_WORDS = 300_000

LETTERS = re.compile(r"[^\W\d_]+")
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


class Model(NamedTuple):
    languages: list[str]
    priors: np.ndarray
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word between two spaces that mark its ends."""
    padded = f" {word} "
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def _log_frequencies(counts: dict[str, np.ndarray], totals: np.ndarray) -> dict[str, np.ndarray]:
    return {key: np.log((own + 0.5) / (totals + 1.0)) for key, own in counts.items()}


def build_model(rows: Iterable[tuple[str, str, int]], documents: dict[str, int]) -> Model:
    """A model from (language, word, count) rows and each language's number of documents."""
    languages = sorted(documents)
    place = {language: i for i, language in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for language, word, count in rows:
        words[word][place[language]] += count
        for size in range(1, LONGEST + 1):
            for gram in grams_of(word, size):
                grams[gram][place[language]] += count
    by_size = defaultdict(lambda: np.zeros(len(languages)))
    for gram, own in grams.items():
        by_size[len(gram)] += own
    scored = {gram: np.log((own + 0.5) / (by_size[len(gram)] + 1.0)) for gram, own in grams.items() if own.sum() > 1}
    totals = sum(words.values()) if words else np.zeros(len(languages))
    priors = np.log(np.array([documents[x] for x in languages], float)) if languages else np.zeros(0)
    return Model(languages, priors, _log_frequencies(words, totals), scored)


class WordScores(dict):
    """Maps a word to its row in `rows`, scoring words on their first use."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.rows = np.zeros((CACHED_WORDS, len(model.languages)))

    def __missing__(self, word: str) -> int:
        self.rows[len(self)] = self.score(word)
        self[word] = place = len(self)
        return place

    def score(self, word: str) -> np.ndarray | float:
        if (known := self.model.words.get(word)) is not None:
            return known
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            if found := [self.model.grams[g] for g in grams_of(word, size) if g in self.model.grams]:
                return np.mean(found, axis=0)
        return 0.0

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the scores of `words`, taken in parts that the cache can hold."""
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), CACHED_WORDS // 2):
            part = words[start : start + CACHED_WORDS // 2]
            if len(self) + len(part) > CACHED_WORDS:
                self.clear()
            places = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.rows[places].sum(axis=0)
        return total


def predict(text: str | None, scores: WordScores) -> tuple[str, float]:
    """The likeliest language of a text and its probability against the others."""
    words = LETTERS.findall((text or "").lower())
    model = scores.model
    if not model.languages or not any(map(str.isalpha, (c for word in words for c in word))):
        return UNKNOWN, 0.0
    total = scores.total(words) + model.priors
    best = int(total.argmax())
    return model.languages[best], 1.0 / math.fsum(np.exp(total - total[best]))


def learn(labelled: DataFrame, most: int = TRAIN_DOCS) -> Model:
    """Fits a model on `labelled` (text, lang), on a sample by hash of each language with over `most` rows.

    Rows without a text or a language teach nothing.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    documents = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    limits = [(lang, hash_limit(most, count)) for lang, count in documents.items()]
    limits = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, most bigint"))
    chosen = known.join(limits, "lang").where(F.pmod(F.xxhash64("text"), F.lit(HASHES)) < F.col("most"))
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    ranked = words.groupBy("lang", "word").count().groupBy("lang").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("count", "word")), asc=False), 1, WORDS).alias("top")
    )
    rows = ranked.select("lang", F.explode("top").alias("top")).select("lang", "top.word", "top.count").collect()
    return build_model(((r["lang"], r["word"], r["count"]) for r in rows), documents)


def identifier(df: DataFrame, model: Model):
    """A column function that gives a text's lang_pred and score.

    A null text and one without a letter get `und` with score 0, and so does every text where
    nothing was learned.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def identify(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(shared.value)
        for texts in parts:
            found = [predict(text, scores) for text in texts.to_pylist()]
            yield pa.array([dict(zip(PREDICTION.names, x)) for x in found], to_arrow_type(PREDICTION))

    return identify


def remainder(doc_id: Column | str, parts: int) -> Column:
    """crc32 of the id as text, modulo `parts`; null for a null id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(parts))


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score, learned from the rows not held out.

    Rows whose id falls in fold 0 are held out.  Rows with a null id are neither held out nor learned from.
    """
    fold = remainder("doc_id", folds)
    model = learn(docs.where(fold != 0))
    return docs.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), identifier(docs, model)(docs["text"]).alias("p")
    ).select("doc_id", "held_out", "p.*")
