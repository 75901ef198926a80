"""Unigram segmentation against the public SentencePiece library, and round trips."""

import os
import random
import struct
import time

import pytest
from sentencepiece import SentencePieceProcessor

from curato.llm import pieces


def field(number, kind, value):
    if kind == 2:
        return bytes([number << 3 | 2]) + length(len(value)) + value
    return bytes([number << 3 | kind]) + (struct.pack("<f", value) if kind == 5 else length(value))


def length(n):
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def model_file(folder, *changes):
    """A small unigram model file, put together by hand with random scores; `changes` are fields of its normaliser."""
    rng = random.Random(6)
    words = {"▁", "▁▁", "a", "b", "c", "é", "ab", "▁a", "▁ab", "bc", "abc", "▁▁▁▁", "ca", "cab", "éa", "日"}
    rows = [("<unk>", 0.0, 2), ("<s>", 0.0, 3)] + [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)]
    rows += [(w, -rng.uniform(1, 9), 1) for w in sorted(words)]
    body = b"".join(field(1, 2, field(1, 2, w.encode()) + field(2, 5, s) + field(3, 0, t)) for w, s, t in rows)
    trainer = field(3, 0, 1) + b"\x98\x02\x01"  # unigram, with byte fallback (field 35)
    normalizer = field(1, 2, b"identity") + field(3, 0, 1) + field(4, 0, 0) + field(5, 0, 1) + b"".join(changes)
    path = folder / "small.model"
    path.write_bytes(body + field(2, 2, trainer) + field(3, 2, normalizer))
    return str(path)


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    return model_file(tmp_path_factory.mktemp("model"))


def test_same_pieces_as_the_public_library(unigram_model):
    model = SentencePieceProcessor(model_file=unigram_model)
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcé日x \nß", k=rng.randint(0, 25))) for _ in range(3_000)]
    ids, ends = pieces.encode([text.encode() for text in texts], pieces.load_vocabulary(unigram_model))
    for text, start, end in zip(texts, [0, *ends], ends):
        ours, theirs = ids[start:end].tolist(), model.encode(text)
        # "▁" and "▁▁" score the same in either order, and rounding decides.
        assert ours == theirs or sorted(ours) == sorted(theirs) and "  " in text, text


def test_round_trip(spark, unigram_model):
    rng = random.Random(3)
    texts = [None, "", " ", "  a  ", "▁ literal ▁", "日本\x00 語\r\n", "ab" * 30_000, "x " * 20_000]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF), rng.randrange(0x10000, 0x1FFFF)]))
              for _ in range(40)) for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as piece_ids")
    for path in [unigram_model, *([None] if os.environ.get("TOKENIZER_DIR") else [])]:
        rows = pieces.encode_documents(df, path).collect()
        assert len(rows) == len(texts) and all(r.restored for r in rows)
        assert all(len(r.piece_ids) == r.n_pieces and bool(r.n_pieces) == bool(texts[r.doc_id]) for r in rows)
    assert pieces.encode_documents(df.limit(0), unigram_model).count() == 0


def test_merge_ranks_become_log_probabilities():
    scores = pieces.log_scores([0.0, -1.0, -2.0, -3.0])
    assert scores == sorted(scores, reverse=True)
    assert sum(2.718281828459045**s for s in scores) == pytest.approx(1)
    assert pieces.log_scores([-1.5, -0.5]) == [-1.5, -0.5]


def test_long_words_get_the_same_pieces(unigram_model, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé日xß", k=rng.randint(1, 60))).encode() for _ in range(2_000)]
    vocabulary = pieces.load_vocabulary(unigram_model)
    together = pieces.encode(words, vocabulary)
    monkeypatch.setattr(pieces, "LONG_WORD", 7)
    one_by_one = pieces.encode(words, vocabulary)
    assert all((a == b).all() for a, b in zip(together, one_by_one))


def test_a_million_characters_without_a_space(unigram_model):
    vocabulary = pieces.load_vocabulary(unigram_model)
    text = "".join(random.Random(5).choices("abc日", k=1_000_000)).encode()
    started = time.perf_counter()
    ids, ends = pieces.encode([text], vocabulary)
    assert time.perf_counter() - started < 30
    assert pieces.decode(ids, ends, vocabulary) == [text]


def test_a_model_that_changes_texts_is_refused(tmp_path):
    with pytest.raises(ValueError, match="changes texts"):
        pieces.load_vocabulary(model_file(tmp_path, field(4, 0, 1)))
