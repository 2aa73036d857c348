"""Laws of the time-series reports on the shipped tables."""

from __future__ import annotations

from collections import defaultdict

from chainfold.plans import reports as R
from chainfold.plans import views as V
from chainfold.plans.index import open_index

from .conftest import data_dir

FIELDS = V.POLICY_FIELDS + V.LIMIT_FIELDS


def test_last_policy_version_is_the_current_policy(spark):
    for scale in ("sf0.01", "odd"):
        t = open_index(spark, data_dir(scale)).tables
        policy = V.vault_policy(t)
        current = {(r.chain_id, r.vault): tuple(r[f] for f in FIELDS) for r in policy.collect()}
        versions = defaultdict(list)
        for r in R.vault_policy_history(t, policy).collect():
            versions[(r.chain_id, r.vault)].append(r)
        assert versions.keys() == current.keys()
        for key, rows in versions.items():
            rows.sort(key=lambda r: r.version)
            assert [r.version for r in rows] == list(range(1, len(rows) + 1))
            for a, b in zip(rows, rows[1:]):
                assert a.valid_to_block == b.valid_from_block
            assert rows[-1].valid_to_block is None
            assert tuple(rows[-1][f] for f in FIELDS) == current[key]


def test_daily_close_matches_last_snapshot_of_the_day(spark):
    t = open_index(spark, data_dir("sf0.01")).tables
    snaps = V.snapshots(t).collect()
    last = {}
    for r in snaps:
        k = (r.chain_id, r.vault, r.block_timestamp // 86400)
        if k not in last or r._seq > last[k]._seq:
            last[k] = r
    for r in R.vault_daily_close(V.snapshots(t)).collect():
        s = last[(r.chain_id, r.vault, r.day.toordinal() - 719163)]
        assert (r.liquid_balance, r.outstanding_exposure, r.fee_bps) == (
            s.liquid_balance, s.outstanding_exposure, s.fee_bps)
