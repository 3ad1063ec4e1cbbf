"""Text jobs against plain versions of what they return, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from satflow.llm.quality_rules import quality_report
from satflow.llm.repeats import repeat_report


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)}


def test_repeated_bytes(spark, small, texts):
    seen, want = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data) + 2, np.int8)
        for start in range(len(data) - 99):
            part = data[start:start + 100]
            if part in seen:
                gone[start + 1:start + 101] = 1
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        want[doc_id] = (len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeat_report(spark, small).collect()} == want


def test_quality_counts(spark, small, texts):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))

    found = quality_report(spark, small).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {doc_id: counts(text) for doc_id, text in texts.items()}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept for r in found if r.base_failed)


def test_pipeline(spark, small, texts):
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in corpus_pipeline.run(spark, small).collect():
        documents[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept = {}
    for doc_id, pieces in documents.items():
        ids = np.frombuffer(b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start)), "<u4")
        assert len(ids) == pieces[0].doc_tokens and ids[-1] == 1
        kept[doc_id] = tokenizer.decode(ids[:-1].tolist())
    assert kept and kept.keys() <= texts.keys()
    # One of several equal texts stays at most, and no benchmark item does.
    assert len({texts[doc_id] for doc_id in kept}) == len(kept)
    items = [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").select("text").collect() if r.text]
    plain = [tokenizer.decode(tokenizer.encode(item, add_special_tokens=False).ids) for item in items]
    assert not [doc_id for doc_id, text in kept.items() if any(item in text for item in plain)]
