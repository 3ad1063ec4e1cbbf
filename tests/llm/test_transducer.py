"""The compiled tokenizer against the tokenizer's own library, and the operators that use it."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from satflow.llm import packing, transducer
from satflow.llm.token_counts import count_tokens, token_report

# Made up for the test: contractions, special tokens, capitals with odd small forms, long words.
ODD = ["", "a", "'s", "''s'sam it's 'RE x'll !'s don't we'vet I'm'd '", "<|endoftext|>a<|startoftext|> <|EndOfText|>",
       "Σας ΟΔΟΣ", "İstanbul ĳ ﬁ é ́a", "12345 ４５ ½",
       "日本語 한국어", "a" * 5000, "aaab" * 999, "  ​ x y", "\U0001f469‍\U0001f467",
       "\x00\x01", "� ", "\U00010d52\U00010d53"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(path)
    return lambda texts: [e.ids for e in own.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def compiled(path):
    return transducer.Transducer(path)


def _same(compiled, library, texts):
    want = library(texts)
    assert compiled.count(texts).tolist() == [len(w) for w in want]
    assert [np.frombuffer(i, "<u4").tolist() for i in compiled.ids(texts)] == want


@pytest.mark.parametrize("piece", [1 << 20, 40])
def test_odd_texts(compiled, library, monkeypatch, piece):
    monkeypatch.setattr(transducer, "PIECE", piece)
    rng = random.Random(1)
    syllables = ["ing", "th", "er", "an", "'s", "'", "T", "1", " ", "\n", ".", "é", "xq"]
    _same(compiled, library, ODD + ["".join(rng.choices(syllables, k=rng.randrange(200))) for _ in range(500)])


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_any_text(compiled, library, text):
    _same(compiled, library, [text, text + " " + text])


def test_starting_over_changes_nothing(compiled, library, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 50)
    for text in ODD:
        _same(compiled, library, [text])


def test_other_splits_are_refused():
    with pytest.raises(ValueError):
        transducer.Transducer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_of_documents(spark, data_root, library):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        texts = [r.text or "" for r in docs]
        want = sorted((r.doc_id, len(t.encode()), len(ids), len(ids) > 2048) for r, t, ids in zip(docs, texts, library(texts)))
        assert sorted(map(tuple, token_report(spark, f"{data_root}/{folder}").collect())) == want


def test_counts_of_odd_rows(spark, path):
    rows = [(2**60 + 1, "a b", 1), (None, None, 2), (7, "", 3), (7, "", 3), (8, "word " * 300_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    found = sorted(map(tuple, count_tokens(docs, path, limit=1).collect()), key=str)
    assert found == sorted([(2**60 + 1, 3, 2, True), (None, 0, 0, False), (7, 0, 0, False), (7, 0, 0, False),
                            (8, 1_500_000, 300_000, True)], key=str)
    assert count_tokens(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_ids_are_the_librarys(spark, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    pieces = packing.pack_documents(spark, docs, path, window=64, with_ids=True).orderBy("doc_id", "start").collect()
    found = {i: [] for i in range(len(ODD))}
    for piece in pieces:
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    own = Tokenizer.from_file(path)
    assert list(found.values()) == [own.encode(t, add_special_tokens=False).ids + [1] for t in ODD]
