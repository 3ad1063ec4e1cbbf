"""Fee rates, odds of confirmation and records without totals against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from satflow.functions.bands import BAND_EDGES
from satflow.plans import fees as P
from satflow.sources.tables import read_block_members, read_tx_typed

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _band(v):
    return None if v is None or math.isnan(v) else 1 + sum(v >= e for e in BAND_EDGES)


def _rate(x):
    return None if x.fees is None or math.isnan(x.fees) or not x.size or x.size <= 0 else x.fees * 100000000 / x.size


@FOLDERS
def test_fee_rate_by_band(spark, data_root, folder):
    path, rates = f"{data_root}/{folder}", defaultdict(list)
    for r in read_tx_typed(spark, path).collect():
        if _band(r.x.total_input) and _rate(r.x) is not None:
            rates[_band(r.x.total_input), r.ts.replace(minute=0, second=0, microsecond=0)].append(_rate(r.x))
    found = P.fee_rate_by_band(spark, path).collect()
    assert {(r.category, r.hour_start): r.n for r in found} == {k: len(v) for k, v in rates.items()}
    for r in found:
        own = sorted(rates[r.category, r.hour_start])
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(own, 1) if v == value]
            assert min(abs(i - math.ceil(share * r.n)) for i in ranks) <= max(1, 0.01 * r.n)


@FOLDERS
def test_fee_confirmation_odds(spark, data_root, folder):
    path, first, placed = f"{data_root}/{folder}", {}, {}
    members = read_block_members(spark, path).collect()
    for m in members:
        placed[m.tx_index] = min(m.ts, placed.get(m.tx_index, m.ts))
    for r in sorted(read_tx_typed(spark, path).collect(), key=lambda r: r.seq):
        first.setdefault(r.x.tx_index, r)
    end, want = max(m.ts for m in members) - dt.timedelta(hours=1), defaultdict(list)
    for i, r in first.items():
        if i is not None and _rate(r.x) is not None and r.ts <= end:
            want[max([0, *(e for e in P.RATES if e <= _rate(r.x))])].append(
                [i in placed and placed[i] <= r.ts + dt.timedelta(minutes=m) for m in P.WAITS])
    found = {r.min_rate: tuple(r)[1:] for r in P.fee_confirmation_odds(spark, path).collect()}
    assert found == {k: (len(v), *[pytest.approx(sum(c) / len(v)) for c in zip(*v)]) for k, v in want.items()}


@FOLDERS
def test_upgrade_old_records(spark, data_root, folder):
    path, want = f"{data_root}/{folder}", {}
    for r in read_tx_typed(spark, path).collect():
        if None in (r.x.total_input, r.x.total_output, r.x.fees):
            sums = []
            for values in ([i.prev_out and i.prev_out.value for i in r.x.inputs or []], [o and o.value for o in r.x.out or []]):
                total = 0.0
                for v in values:
                    total = None if total is None or v is None else total + v
                sums.append(total)
            fees = None if None in sums else sums[0] - sums[1]
            want[r.seq] = repr((r.key, *sums, fees, _band(sums[0])))
    assert {r.seq: repr(tuple(r)[1:]) for r in P.upgrade_old_records(spark, path).collect()} == want
