"""Bucketed (skew-safe) running sums and next-row lookups against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from chainfold.plans import views as V
from chainfold.plans.index import open_index
from chainfold.plans.reports import next_in_order

from .conftest import data_dir


@pytest.fixture(scope="module")
def moves(spark):
    t = open_index(spark, data_dir("sf0.001")).tables
    return V.vault_movements(t, V.vault_policy(t))


def expected_running(rows):
    by_vault = defaultdict(list)
    for r in rows:
        by_vault[(r.chain_id, r.vault)].append(r)
    out = {}
    for key, rs in by_vault.items():
        liquid = exposure = None
        for r in sorted(rs, key=lambda r: r._seq):
            if r.d_liquid is not None:
                liquid = (liquid or 0) + r.d_liquid
            if r.d_exposure is not None:
                exposure = (exposure or 0) + r.d_exposure
            out[(r.chain_id, r.block_number, r.log_index)] = (liquid, exposure)
    return out


@pytest.mark.parametrize("bucket_blocks", [1, 7, 500, 10**12])
def test_running_balances_any_bucket_size(moves, bucket_blocks):
    rows = moves.collect()
    want = expected_running(rows)
    got = {
        (r.chain_id, r.block_number, r.log_index): (r.liquid_balance, r.outstanding_exposure)
        for r in V.running_balances(moves, bucket_blocks).collect()
    }
    assert got == want


@pytest.mark.parametrize("bucket_blocks", [1, 13, 10**12])
def test_next_in_order_any_bucket_size(moves, bucket_blocks):
    rows = moves.collect()
    by_vault = defaultdict(list)
    for r in rows:
        by_vault[(r.chain_id, r.vault)].append(r)
    want = {}
    for rs in by_vault.values():
        rs = sorted(rs, key=lambda r: r._seq)
        for a, b in zip(rs, rs[1:] + [None]):
            want[(a.chain_id, a.block_number, a.log_index)] = None if b is None else b.block_timestamp
    got = {
        (r.chain_id, r.block_number, r.log_index): r.next_ts
        for r in next_in_order(moves, ["chain_id", "vault"], "block_timestamp", bucket_blocks, "next_ts").collect()
    }
    assert got == want


def test_fee_tier_transitions_match_python(spark):
    from chainfold.plans.reports import fee_tier_transitions

    t = open_index(spark, data_dir("sf0.01")).tables
    snaps = V.snapshots(t).collect()
    by_vault = defaultdict(list)
    for r in snaps:
        by_vault[(r.chain_id, r.vault)].append(r)
    want = set()
    for (chain, vault), rs in by_vault.items():
        rs = sorted(rs, key=lambda r: r._seq)
        for a, b in zip(rs, rs[1:]):
            if a.tier != b.tier:
                want.add((chain, vault, b.block_number, b.log_index, a.tier, b.tier))
    got = {
        (r.chain_id, r.vault, r.block_number, r.log_index, r.from_tier, r.to_tier)
        for r in fee_tier_transitions(V.snapshots(t), bucket_blocks=97).collect()
    }
    assert got == want
