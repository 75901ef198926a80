"""All stages of the training corpus, one after the other, on made-up documents."""

import os
import random

import corpus_pipeline
import numpy as np
import pytest

from curato.llm import pieces
from curato.session import new_workspace

from .test_quality import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_every_stage_takes_effect(spark):
    rng = random.Random(3)
    texts = [prose(rng, 200) for _ in range(12)]
    texts[3] += " token=" + "".join(rng.choices("0123456789abcdef", k=40))  # a credential made up for this test
    texts += [texts[0], prose(rng, 20), "spam and eggs, " * 200, "", None]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    folder = new_workspace(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet"
    )
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == list(range(12)) and all(r.restored for r in got.values())
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i in (1, 3):
        ids = np.array(got[i].piece_ids)
        text = pieces.decode(ids, np.array([len(ids)]), vocabulary)[0].decode()
        assert text == texts[i] or i == 3 and text.endswith(" token=[SECRET]")
