"""Amount arithmetic.

Totals are left-to-right double sums of per-element BTC values, each element
converted from satoshi first.  The order matters: 70000000 + 20000000 +
10000000 satoshi give 0.9999999999999999 BTC this way, which falls in a
different size band than the exact 1.0.  ``aggregate`` over the array keeps
that order inside one task, so no shuffle or explode is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Satoshi per bitcoin.
SATOSHI_PER_BTC = 100000000


def ordered_sum_sql(array_sql: str, element_sql: str = "e") -> str:
    """SQL for the left-to-right double sum of ``element_sql`` over an array.

    ``element_sql`` is an expression of the lambda variable ``e``.
    """
    return f"aggregate({array_sql}, CAST(0 AS DOUBLE), (acc, e) -> acc + {element_sql})"


def ordered_sum(array_col: str, element_sql: str = "e") -> Column:
    return F.expr(ordered_sum_sql(array_col, element_sql))


def satoshi_to_btc(col: Column) -> Column:
    return col.cast("double") / F.lit(float(SATOSHI_PER_BTC))
