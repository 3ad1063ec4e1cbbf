"""Size bands and alert text.

Band edges in BTC, first match wins: below 1, below 10, below 50, below 100,
below 1000, and 1000 or more.  Bands 5 and 6 raise alerts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges (exclusive) of bands 1-5; band 6 is everything from 1000 up.
BAND_EDGES = [1.0, 10.0, 50.0, 100.0, 1000.0]

# Alert severity per band.
SEVERITY = {5: "ALERT_high", 6: "ALERT_very_high"}

# Alert text around the rendered record, per severity.
ALERT_PREFIX = {
    "ALERT_high": "ALERT_high: transaction with hash: {key}\n100 <= Value: ",
    "ALERT_very_high": "ALERT_very_high: transaction with hash: {key}\n1000 <= Value: ",
}
ALERT_SUFFIX = {
    "ALERT_high": " < 1000 btc\n",
    "ALERT_very_high": " btc\n",
}


def size_band(value: Column) -> Column:
    """Band 1-6 of an amount; NULL for NULL or NaN, which are not routed.

    The stored double is compared as is, so 0.9999999999999999 is band 1.
    """
    expr = None
    for band, edge in enumerate(BAND_EDGES, start=1):
        cond = value < F.lit(edge)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    expr = expr.otherwise(F.lit(6))
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int")).otherwise(
        expr.cast("int"))


def severity(band: Column) -> Column:
    return (F.when(band == 5, F.lit(SEVERITY[5]))
            .when(band == 6, F.lit(SEVERITY[6])))


def alert_message(sev: Column, key: Column, record_text: Column) -> Column:
    """Alert text: header naming the hash, the whole record, the band bound."""
    def build(name: str) -> Column:
        head, tail = ALERT_PREFIX[name].split("{key}")
        return F.concat(F.lit(head), key, F.lit(tail), record_text, F.lit(ALERT_SUFFIX[name]))
    return F.when(sev == SEVERITY[5], build(SEVERITY[5])).when(
        sev == SEVERITY[6], build(SEVERITY[6]))
