"""Language identification on held-out text of made-up languages and on odd rows."""

import random

import numpy as np

from curato.llm import language

SYLLABLES = {"aa": ["ba", "lo", "ki", "mu"], "bb": ["schu", "ter", "ging", "mu"], "cc": ["è", "ou", "ki", "ré"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))).capitalize() for _ in range(n))


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, text(rng, lang, rng.randint(8, 40)), lang if i % 4 else None, lang))
    odd = [(600, None, "aa", None), (601, "", None, None), (602, "12 _ 34 ½", "bb", None), (None, text(rng, "cc", 20), "cc", "cc")]
    df = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify_languages(df).collect()}
    assert len(got) == len(rows) + len(odd)
    held = [r for r in rows if got[r[0]].held_out]
    assert 80 < len(held) < 160
    assert np.mean([got[i].lang_pred == lang for i, _, _, lang in held]) > 0.97
    assert {got[i].lang_pred for i in (600, 601, 602)} == {"und"}
    assert got[None].lang_pred == "cc" and not got[None].held_out
    assert all(0 <= r.score <= 1 for r in got.values())


def test_unseen_words_use_the_longest_known_grams():
    model = language.build_model([("x", "hello", 5), ("y", "yellow", 5)], {"x": 1, "y": 1})
    scores = language.WordScores(model)
    want = model.grams[" hell"]
    assert np.allclose(scores.score("hellish"), want)
    assert language.predict("hellish", scores)[0] == "x" and language.predict("mellow", scores)[0] == "y"


def test_nothing_learned(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert language.identify_languages(df).first().lang_pred == "und"
    assert language.identify_languages(df.limit(0)).count() == 0
