"""The structure of JSON messages: every field, with the types in which it arrives."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def json_fields(text: str | None) -> set[tuple[str, str]]:
    """The paths in a message, each with its type; ``$`` is the whole message.

    Members add ``.name``, elements ``[]``.  Text that is no standard JSON, or is nested
    deeper than the parser goes, is ``invalid`` as a whole.
    """
    try:
        # Whole numbers as floats, so that their length has no limit.
        message = json.loads(text or "", parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found, left = set(), [("$", message)]
    while left:
        path, value = left.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            left.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}[]", element) for element in value)
    return found


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each batch, so that only one row per field and batch is shuffled."""
    for batch in batches:
        counts: dict[tuple[str, str], tuple[int, int]] = {}
        for seq, text in zip(batch["seq"].tolist(), batch["value"]):
            for field in json_fields(text):
                n, first = counts.get(field, (0, seq))
                counts[field] = n + 1, min(first, seq)
        # Half of a surrogate pair can be escaped in a name, but not be stored.
        yield pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, n, first)
                            for (path, kind), (n, first) in counts.items()],
                           columns=["path", "json_type", "n", "first_seq"])


def schema_profile(feed: DataFrame) -> DataFrame:
    """``path, json_type, n_messages, first_seq`` of every field found in the feed.

    Landed copies of a message (same ``seq``) count once.  The messages with a row for
    ``$`` add up to all messages.
    """
    return (feed.select("seq", "value").dropDuplicates(["seq"])
            .mapInPandas(_profile, "path string, json_type string, n bigint, first_seq bigint")
            .groupBy("path", "json_type")
            .agg(F.sum("n").alias("n_messages"), F.min("first_seq").alias("first_seq")))
