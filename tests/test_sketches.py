"""Sketch-based answers stay inside their stated error against exact values."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from chainfold import jobs
from chainfold.plans import views as V
from chainfold.plans.index import open_index

from .conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def within_rank_bounds(values, q, estimate):
    s = sorted(values)
    n = len(s)
    lo = s[min(max(math.floor((q - 0.01) * n), 0), n - 1)]
    hi = s[min(max(math.ceil((q + 0.01) * n), 0), n - 1)]
    return lo <= estimate <= hi


def test_distinct_senders_within_five_percent(spark, root):
    t = open_index(spark, root).tables
    exact = defaultdict(set)
    for r in t.table("intent_router__intent_created").select("chain_id", "block_timestamp", "sender").collect():
        exact[(r.chain_id, r.block_timestamp // 86400)].add(r.sender.lower())
    for r in jobs.approx_distinct_senders_daily(spark, root).collect():
        n = len(exact[(r.chain_id, (r.day.toordinal() - 719163))])
        assert abs(r.senders_estimate - n) <= 0.05 * n


def test_fill_amount_quantiles_within_rank_bounds(spark, root):
    t = open_index(spark, root).tables
    amounts = defaultdict(list)
    for r in V.fills(t).collect():
        if r.output_amount is not None:
            amounts[(r.chain_id, r.vault)].append(float(r.output_amount))
    for r in jobs.approx_fill_amount_quantiles(spark, root).collect():
        vals = amounts[(r.chain_id, r.vault)]
        assert r.fills == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank_bounds(vals, q, est)


def test_fill_latency_quantiles_within_rank_bounds(spark, root):
    lat = defaultdict(list)
    for r in jobs.fill_latency(spark, root).collect():
        lat[(r.source_chain_id, r.destination_chain_id)].append(r.latency_seconds)
    for r in jobs.approx_fill_latency_quantiles(spark, root).collect():
        vals = lat[(r.source_chain_id, r.destination_chain_id)]
        assert r.fills == len(vals)
        assert within_rank_bounds(vals, 0.5, r.p50_seconds)
        assert within_rank_bounds(vals, 0.95, r.p95_seconds)
