"""Account statements and the queue of pending transactions."""

from __future__ import annotations

import math

import pytest

from satflow.operators.addresses import address_statements
from satflow.sources.tables import read_tx_typed


def test_statements_do_not_depend_on_slices(spark, data_root):
    typed = read_tx_typed(spark, f"{data_root}/sf0.001")
    fine, coarse = (address_statements(typed, width) for width in ("1 second", "1 day"))
    assert fine.exceptAll(coarse).isEmpty() and coarse.exceptAll(fine).isEmpty()
