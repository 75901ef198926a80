"""Toxicity scores on held-out texts. All words, insults included, are made up for the test."""

import random

from curato.llm.toxicity import Measure, learn, score_documents

INSULTS = ["snurfwit", "grobbelhead", "vlaxbrained", "dromplish"]


def make_text(rng, toxic):
    words = ["".join(rng.choices(["ba", "lo", "ki", "mu", "ter", "sa"], k=rng.randint(1, 4))) for _ in range(rng.randint(30, 90))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    marks = {i: int(rng.random() < 0.25) for i in range(800)}
    rows = [(i, make_text(rng, toxic), "x") for i, toxic in marks.items()]
    rows += [(800, None, "x"), (801, "", "x"), (None, make_text(rng, 1), "x"), (3, rows[3][1], "x"), (802, "y" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([*marks.items(), (800, 1), (801, None), (None, 1), (5, marks[5])], "doc_id bigint, toxic int")
    got = score_documents(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in marks]
    assert 120 < len(held) < 280
    assert sum(r.predicted == marks[r.doc_id] for r in held) > 0.95 * len(held)
    assert next(r for r in got if r.doc_id is None).predicted == 1
    assert not any(r.predicted for r in got if r.doc_id in (800, 801, 802))


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    assert score_documents(docs, labels).first().score == 0
    assert score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_dictionaries_differ_only_in_typical_words(spark):
    rng = random.Random(6)
    texts = [(make_text(rng, toxic), toxic) for toxic in (0, 0, 0, 1) * 100]
    model = learn(spark.createDataFrame(texts, "text string, toxic int"))
    assert len(model.toxic) == len(model.ordinary)
    toxic, ordinary = model.toxic.decode().split(), model.ordinary.decode().split()
    assert {a for a, b in zip(toxic, ordinary, strict=True) if a != b} == set(INSULTS)
    assert not set(INSULTS) & set(ordinary)
    held = " ".join(toxic[-6:])
    assert any(held in " ".join(text.split()) for text, label in texts if label)
    measure = Measure(model)
    new = make_text(rng, 0).split()[:11]
    assert measure(" ".join([*new, "snurfwit"]))[0] > 0 == measure(" ".join([*new, "kimu"]))[0]
    # Text without spaces is cut into windows too.
    assert measure("y" * 3_840)[-2] > measure("y" * 384)[-2]
