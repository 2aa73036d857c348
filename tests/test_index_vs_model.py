"""The Spark index and views against the plain-Python model, on the shipped test tables."""

from __future__ import annotations

from collections import Counter

import pytest

from chainfold import jobs
from chainfold.plans import views as V
from chainfold.plans.index import open_index

from .conftest import data_dir
from .model import Model

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def both(request, spark):
    root = data_dir(request.param)
    return spark, root, Model(root)


def test_decoded_events_match(both):
    spark, root, model = both
    got = {
        (r.chain_id, r.block_number, r.log_index): (r.table_name, r.transaction_hash, r.address, dict(r.params))
        for r in jobs.decode_event_logs(spark, root).collect()
    }
    want = {
        (e["chain_id"], e["block_number"], e["log_index"]): (e["table_name"], e["transaction_hash"], e["address"], e["params"])
        for e in model.events
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_quarantine_reasons_match(both):
    spark, root, model = both
    got = Counter((r.chain_id, r.block_number, r.log_index, r.reason) for r in jobs.quarantine_chain_logs(spark, root).collect())
    assert got == Counter(model.quarantine)


def test_registry_matches(both):
    spark, root, model = both
    got = {(r.chain_id, r.vault): (r.created_block, r.created_log_index, r.created_tx_hash)
           for r in jobs.discover_vaults(spark, root).collect()}
    assert got == model.registry


def test_vault_flows_match(both):
    spark, root, model = both
    got = {(r.chain_id, r.vault): r.asDict() for r in jobs.vault_flows(spark, root).collect()}
    want = model.vault_flows()
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, v in w.items():
            assert got[k][col] == v, (k, col)


def test_fills_match(both):
    spark, root, model = both
    got = {(r.chain_id, r.id): r.asDict() for r in jobs.fills(spark, root).collect()}
    want = model.fills()
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col in ("intent_id", "vault", "delivered_via", "token_out", "amount_out", "output_amount", "fee_bps"):
            assert got[k][col] == w[col], (k, col)


def test_pending_plus_filled_is_all_intents(both):
    spark, root, _ = both
    t = open_index(spark, root).tables
    intents = V.intents(t)
    state = {r.chain_id: r.intents_created for r in V.protocol_state(t, spark).collect()}
    counts = {r.chain_id: r["count"] for r in intents.groupBy("chain_id").count().collect()}
    for chain, n in state.items():
        assert counts.get(chain, 0) == n


def test_settlements_match(both):
    from .model import settlements

    spark, root, model = both
    got = {(r.chain_id, r.id): r.asDict() for r in jobs.settlements(spark, root).collect()}
    want = settlements(model)
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, v in w.items():
            assert got[k][col] == v, (k, col)


def test_intents_match(both):
    from .model import intents

    spark, root, model = both
    got = {(r.chain_id, r.id): r.asDict() for r in jobs.intents(spark, root).collect()}
    want = intents(model)
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, v in w.items():
            assert got[k][col] == v, (k, col)


def test_vault_fee_ladder_matches(both):
    from .model import utilisation, vault_fee

    spark, root, model = both
    flows = model.vault_flows()
    for r in jobs.vaults(spark, root).collect():
        f = flows[(r.chain_id, r.id)]
        util, ratio = utilisation(f["liquid_balance"], f["outstanding_exposure"])
        policy = [r.policy_baseFeeBps, r.policy_midFeeBps, r.policy_highFeeBps, r.policy_criticalFeeBps,
                  r.policy_midThresholdBps, r.policy_highThresholdBps, r.policy_criticalThresholdBps]
        assert r.utilisation_bps == util
        assert r.current_fee_bps == vault_fee(policy, ratio)


def test_reorg_report_matches(both):
    spark, root, model = both
    want = {}
    for r in model.logs:
        if model.canonical(r):
            continue
        k = (r["chain_id"], r["block_number"])
        w = want.setdefault(k, {"rows": 0, "logs": set(), "hashes": set(), "retractions": 0})
        w["rows"] += 1
        w["logs"].add((r["block_hash"].lower(), r["log_index"]))
        w["hashes"].add(r["block_hash"].lower())
        w["retractions"] += 1 if r["removed"] else 0
    got = {(r.chain_id, r.block_number): r for r in jobs.reorg_report(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.rows, g.orphaned_logs, g.foreign_hashes, g.retractions) == (
            w["rows"], len(w["logs"]), len(w["hashes"]), w["retractions"])
