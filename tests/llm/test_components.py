"""Connected components against brute force, and the split of a very busy node."""

from __future__ import annotations

import random

import pytest

from satflow.llm.components import connected_components, with_smallest


def reachable(edges):
    """The smallest node that each node with a real edge reaches."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        left = [] if start in found else [start]
        while left:
            node = left.pop()
            if node not in found:
                found[node] = start
                left.extend(near[node])
    return found


@pytest.mark.parametrize("seed", range(3))
def test_equal_to_brute_force(spark, seed):
    draw = random.Random(seed)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    # One busy node, a long chain, a loop, a repeated edge and missing ends.
    edges += [(1000, n) for n in range(1001, 1400)] + [(n, n + 1) for n in range(2000, 2060)]
    edges += [(5000, 5000), edges[0], (None, 3), (4, None)]
    found = connected_components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == reachable(edges)


def test_no_edges(spark):
    assert connected_components(spark, spark.createDataFrame([], "a string, b string")).isEmpty()


def test_busy_node_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        edges = spark.range(400_000, numPartitions=8).selectExpr("IF(id % 4 = 0, id, 7) AS a", "hash(id) AS b")
        joined = with_smallest(spark, edges)
        joined.write.format("noop").mode("overwrite").save()
        assert joined.count() == 400_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
