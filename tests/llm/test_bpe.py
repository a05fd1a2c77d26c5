"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from precinct.llm import bpe

ODD = [None, "", "   ", "Hello, it's Zoë's ΣΑΣ <|endoftext|>x I'LL 123 ¼ … <|ENDOFTEXT|>",
       "é İx \x1c a\x00b", "a" * 3000 + "!?" * 2000, "<|startoftext|>", "the the the, the."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_and_text_equal_library(spark, docs_of, path, monkeypatch):
    library = Tokenizer.from_file(path)
    docs = docs_of(ODD).selectExpr("*", "1 as decoded")
    rows = bpe.decode_tokens(bpe.encode_tokens(docs, path), path).orderBy("doc_id").collect()
    for text, row in zip(ODD, rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_tokens(docs.limit(0), path).count() == 0


def test_one_python_step_encodes_and_decodes(docs_of, path):
    tokens = bpe.decode_tokens(bpe.encode_tokens(docs_of(ODD), path), path)
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert "from_json" not in plan      # the vocabulary is read once, not for each text


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.characters(max_codepoint=0x2FF), max_size=40),
                      min_size=1, max_size=5))
def test_any_text(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = bpe.Encoder(bpe.Vocabulary(path))
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts).to_pylist() == want
    assert encoder.encode(texts).to_pylist() == want     # now from memory
