"""Ids that a float can't hold come back unchanged, also beside a null id."""

from __future__ import annotations

import pytest

from satflow.llm.licences import NOTICES, PHRASES, scan_licences
from satflow.llm.repeats import remove_repeats

IDS = [2**53 + 1, 2**53 + 2, 2**53 + 3, None, -(2**62) - 1]


def test_licence_scan(spark):
    docs = spark.createDataFrame([(i, "All rights reserved.") for i in IDS], "doc_id bigint, text string").coalesce(1)
    found = scan_licences(docs, NOTICES, PHRASES)
    assert found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert {r.doc_id for r in found.where("n_base = 1").collect()} == set(IDS)


def _removed(texts: list[bytes], width: int = 100) -> list[int]:
    """Bytes of each text, in order, under a string of ``width`` bytes that started earlier."""
    seen, out = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text) - width + 1):
            window = text[i:i + width]
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out.append(len(gone))
    return out


@pytest.mark.parametrize("files", [1, 4])
def test_repeats_equal_brute_force(spark, files):
    """Passages that share parts with others, under neighbouring large ids."""
    words = [f"w{i * 7919 % 1009}" for i in range(400)]
    cuts = [(0, 90), (40, 130), (20, 60), (100, 220), (0, 400)]
    texts = {i: " ".join([f"own{k}", *words[a:b], f"end{k}"] + words[b - 15:b]) for k, (i, (a, b)) in enumerate(zip(IDS, cuts))}
    order = sorted(IDS, key=lambda i: (i is None, i or 0))
    want = dict(zip(order, _removed([texts[i].encode() for i in order])))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(files)
    found = remove_repeats(spark, docs, ["doc_id"]).select("row.doc_id", "n_removed").collect()
    assert dict(map(tuple, found)) == want
