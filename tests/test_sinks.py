"""Result-table sinks: JDBC round trip, merges, and a restarted stream."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from clickflow.schemas import TOTAL_COLUMNS, TOTALS_SCHEMA

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _totals_rows(spark, rows):
    full = [(pid,) + tuple(Decimal(v) if v is not None else None for v in vals) for pid, *vals in rows]
    return spark.createDataFrame(full, TOTALS_SCHEMA)


def _row(pid, eur="0.00", usd="0.00"):
    vals = ["0.00"] * 13
    vals[TOTAL_COLUMNS.index("total_EUR")] = eur
    vals[TOTAL_COLUMNS.index("total_USD")] = usd
    return (pid, *vals)


def test_page_rank_does_not_return_unfinished_ranks(spark):
    from clickflow.operators.graph import page_rank

    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("a", "c", 3)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        page_rank(edges, tolerance=0.0, max_rounds=1)


def test_page_rank_of_a_hot_page_linked_back_and_forth(spark):
    from clickflow.operators.graph import page_rank

    pairs = [("hot", f"p{i}", i % 3 + 1) for i in range(12)] + [(f"p{i}", "hot", 1) for i in range(9)]
    edges = spark.createDataFrame(pairs, "src string, dst string, weight long")
    got = {r["page"]: r["rank"] for r in page_rank(edges, tolerance=1e-4, part_edges=3).collect()}
    out = {a: sum(w for s, _, w in pairs if s == a) for a, _, _ in pairs}
    want = dict.fromkeys(got, 1 / 13)
    for _ in range(200):
        lost = sum(r for p, r in want.items() if p not in out)
        new = dict.fromkeys(got, 0.15 / 13 + 0.85 * lost / 13)
        for a, b, w in pairs:
            new[b] += 0.85 * want[a] * w / out[a]
        want = new
    assert len(got) == 13 and got == pytest.approx(want, rel=1e-3)
