"""Shards are near equal in bytes, and equal texts share one unless they can't fit it."""

from __future__ import annotations

from collections import defaultdict

import pytest

from satflow.llm.sharding import shard_documents, sharded_documents


def _shards(rows) -> tuple[dict, dict, int]:
    """Shards of each text by size and checksum, bytes of each shard, bytes of all."""
    where, full = defaultdict(set), defaultdict(int)
    for r in rows:
        where[r.size, r.text_crc32].add(r.shard)
        full[r.shard] += r.size
    return where, full, sum(full.values())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equal_texts_stay_together(spark, data_root, folder):
    where, full, total = _shards(sharded_documents(spark, f"{data_root}/{folder}").collect())
    assert all(len(shards) == 1 for shards in where.values())
    assert max(full.values()) < 1.05 * total / 16 and min(full.values()) > 0.95 * total / 16


def test_only_a_group_too_large_for_a_shard_is_split(spark):
    """Of eight shards, one group fills three and another nearly one."""
    rows = [(i, "a" * 99) for i in range(3000)] + [(i, "b" * 99) for i in range(3000, 3900)]
    rows += [(i, str(i) * 24) for i in range(4000, 8100)]
    found = shard_documents(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8).collect()
    where, full, total = _shards(found)
    texts = {r.doc_id: (r.size, r.text_crc32) for r in found}
    assert len(where[texts[0]]) >= 3
    assert all(len(shards) == 1 for text, shards in where.items() if text != texts[0])
    assert max(full.values()) < 1.05 * total / 8 and min(full.values()) > 0.95 * total / 8
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
