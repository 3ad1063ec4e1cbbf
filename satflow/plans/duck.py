"""Helpers for the DuckDB statements that state what the jobs return."""

from __future__ import annotations

import re

_ISNAN = re.compile(r"isnan\(([^()]+)\)")


def nan_safe(sql: str) -> str:
    """Make every ``isnan(e)`` also catch NaNs DuckDB reads with a sign bit set.

    Such values print as 'nan' or '-nan' but fail ``isnan``.
    """
    return _ISNAN.sub(lambda m: f"(isnan({m.group(1)}) OR CAST({m.group(1)} AS VARCHAR) "
                                f"ILIKE '%nan')", sql)
