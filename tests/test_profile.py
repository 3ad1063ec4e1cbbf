"""The structure of raw messages."""

from __future__ import annotations

import pytest

from satflow.operators.profile import schema_profile


def test_fields_and_types(spark):
    # Messages made up for the test.
    messages = [
        (1, '{"a": 1, "b": [1, "1", null, {"c": true}]}'), (1, '{"a": 1, "b": [1, "1", null, {"c": true}]}'),
        (2, ' {"b":[], "a":"x", "a":2.5e3}\n'), (3, ""), (4, None), (5, '{"a": NaN}'), (6, "{} {}"), (7, "[" * 200_000),
        (8, '{"\\u0061": ' + "9" * 6000 + "}"), (9, '"7"'), (10, '{"": {"a.b": false}}'), (11, '{"\\ud800": 0}')]
    found = {(r.path, r.json_type): (r.n_messages, r.first_seq)
             for r in schema_profile(spark.createDataFrame(messages, "seq bigint, value string")).collect()}
    assert found == {
        ("$", "object"): (5, 1), ("$", "string"): (1, 9), ("$", "invalid"): (5, 3), ("$.a", "number"): (3, 1),
        ("$.b", "array"): (2, 1), ("$.b[]", "number"): (1, 1), ("$.b[]", "string"): (1, 1), ("$.b[]", "null"): (1, 1),
        ("$.b[]", "object"): (1, 1), ("$.b[].c", "boolean"): (1, 1), ("$.", "object"): (1, 10),
        ("$..a.b", "boolean"): (1, 10), ("$.?", "number"): (1, 11)}
