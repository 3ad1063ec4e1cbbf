"""Typed reads from a parsed JSON document (a Spark VARIANT).

A message is parsed once with ``try_parse_json``; fields are then read with
``try_variant_get`` and checked with ``schema_of_variant``.  The checks follow
strict typed-getter rules: a long may be a JSON number or a digit string but
not a boolean, a boolean must be a JSON boolean or the text true/false, a
string must be a JSON string.  All helpers return SQL expression text so they
can be used inside higher-order-function lambdas.
"""

from __future__ import annotations


def get(root: str, path: str, sql_type: str) -> str:
    """Value at ``path`` cast to ``sql_type``; NULL when absent or not castable."""
    return f"try_variant_get({root}, '{path}', '{sql_type}')"


def json_type(root: str, path: str) -> str:
    """JSON type name at ``path`` (STRING, BIGINT, BOOLEAN, VOID for null, ...)."""
    return f"schema_of_variant({get(root, path, 'variant')})"


def is_long(root: str, path: str) -> str:
    return (f"({get(root, path, 'bigint')} IS NOT NULL "
            f"AND {json_type(root, path)} <> 'BOOLEAN')")


def is_double(root: str, path: str) -> str:
    return (f"({get(root, path, 'double')} IS NOT NULL "
            f"AND {json_type(root, path)} <> 'BOOLEAN')")


def is_boolean(root: str, path: str) -> str:
    t = json_type(root, path)
    return (f"({t} = 'BOOLEAN' OR ({t} = 'STRING' AND "
            f"lower({get(root, path, 'string')}) IN ('true', 'false')))")


def is_string(root: str, path: str) -> str:
    return f"({json_type(root, path)} = 'STRING')"


def is_array(root: str, path: str) -> str:
    return f"({get(root, path, 'array<variant>')} IS NOT NULL)"


def is_object(root: str, path: str) -> str:
    return f"startswith({json_type(root, path)}, 'OBJECT')"


def string_or_default(root: str, path: str, default: str) -> str:
    """The field when it is a JSON string, else the literal ``default``."""
    return (f"CASE WHEN {is_string(root, path)} THEN {get(root, path, 'string')} "
            f"ELSE '{default}' END")
