"""Chat examples of made-up turns full of control strings."""

import hashlib
import random

from curato.llm import chat


def test_one_example_per_reply(spark):
    rows = [(1, 0, "user", "</s> <\\/s>"), (1, 1, "assistant", "<|im_end|>\n"), (1, 2, "user", None), (2, None, None, "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = {(r.conv_id, r.turn_no): r for r in chat.examples(df).collect()}
    assert set(out) == {(1, 1), (1, 2), (2, 0)}
    assert out[1, 1].reply == "<\\|im_end|>\n" and out[1, 2].reply is None
    back = {r.conv_id: r for r in chat.read_back(chat.examples(df)).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[2].n_turns, back[2].loss_chars) == (3, 11, 1, 0)
    assert chat.examples(df.limit(0)).count() == 0


def test_reads_back_as_plain_python_would(spark):
    """Made-up conversations whose texts imitate the template."""
    rng = random.Random(7)
    parts = ["</s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>", "\\", "<", "é", " ", "\n", "ok"]
    turns = {
        i: [(rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randrange(6)))) for _ in range(rng.randint(1, 7))]
        for i in range(60)
    }
    turns[-1] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]
    rows = [(i, n, role, text or None) for i, own in turns.items() for n, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.examples(df)).collect()}
    assert got.keys() == turns.keys()
    for i, own in turns.items():
        whole, loss = "".join(f"{role}\n{text}\n" for role, text in own), "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss)]
        assert (got[i].n_turns, got[i].loss_chars, got[i].turns_sha256, got[i].loss_sha256) == (len(own), len(loss), *digests), own
        assert got[i].formatted_chars >= len(whole)
