"""Conversation repair against a search through all edits in plain Python."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from satflow.llm.structure import repair_conversations, repair_digests

WHITE = " \t\n\x0b\f\r"
#: Who may speak after nothing, system, user and assistant.
DUE = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plain(turns: list[tuple]) -> dict:
    """Faults and the cheapest repair: the first finished way by price and then by audit."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, role or "", text or "") for n, role, text in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done and len(turns) > 6:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in DUE[last] and audit[-2:] != "II":
                heapq.heappush(heap, (cost + 3, audit + "I", i, role[0], (*out, f"{role}:")))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        if faults[i] not in ("blank", "duplicate"):
            cut = 3 * (faults[i] == "truncated")
            if own[:1] and own[:1] in DUE[last]:
                heapq.heappush(heap, (cost + cut, audit + "K", i + 1, own[:1], (*out, f"{own}:{text}")))
            for role in ("user", "assistant"):
                if role[0] in DUE[last]:
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", i + 1, role[0], (*out, f"{role}:{text}")))
    numbers = [n for n, _, _ in turns if n is not None]
    follow = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(f not in ("su", "ua", "au") for f in follow), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


SCHEMA = "conv_id bigint, turn int, role string, text string, place int, fault string"


def test_equals_a_search_through_all_edits(spark):
    """Made-up turns: all kinds of faults, unknown and null roles, null turns and ties."""
    rng = random.Random(5)
    chats = {c: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]),
                  rng.choice(["Yes.", "No! \n", "and then", "", " \t", None, "Why?", "Good.", "So."])) for _ in range(c % 7)]
             for c in range(600)}
    rows = [(c, *turn, 1, "x") for c, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    ids = spark.range(600).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r.asDict() for r in repair_digests(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(found) == 600
    for c, turns in chats.items():
        assert found[c] == {"conv_id": c, **_plain(turns)}, turns


def test_long_conversations(spark):
    """Audits of many limbs: every second pair lacks its answer, or everything is in order."""
    rows = [(1, i, "user", f"Question {i}?") for i in range(150)]
    rows += [(2, i, ("user", "assistant")[i % 2], f"Text {i}.") for i in range(400)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    one, two = repair_conversations(frame).orderBy("conv_id").collect()
    assert (one.cost, one.audit) == (225, "KR" * 75)
    assert (two.cost, two.audit) == (0, "K" * 400)
    assert [t.text for t in two.turns] == [f"Text {i}." for i in range(400)]


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi.", 1, "x"), (None, 2, "assistant", "Hi.", 1, "x"), (7, None, None, None, 1, "x"),
            (7, None, None, None, 1, "x"), (8, 0, "user", "word " * 100_000, 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert (found[None].audit, found[7].audit, found[8].audit) == ("KK", "DD", "D")
    assert repair_conversations(frame.limit(0)).count() == 0
    lone = repair_digests(frame.limit(0), frame.select("conv_id")).collect()
    assert len(lone) == 3 and {(r.cost, r.audit, r.repaired_sha256) for r in lone} == {(0, "", hashlib.sha256(b"").hexdigest())}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_table(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    chats: dict = {}
    for r in table.collect():
        chats.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    found = {r.conv_id: r.asDict() for r in repair_digests(table.repartition(5, F.rand())).collect()}
    assert found == {c: {"conv_id": c, **_plain(t)} for c, t in chats.items()}
