"""Lookups, pages and tiers against the plain-Python model, on the shipped test tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from chainfold import jobs

from .conftest import data_dir
from .model import Model, intents, num


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def model(root):
    return Model(root)


@pytest.fixture(scope="module")
def balances(model):
    found = defaultdict(Decimal)
    for e in model.table("settlement_asset__transfer"):
        value = num(e["params"]["value"]) or 0
        found[(e["chain_id"], e["params"]["from"])] -= value
        found[(e["chain_id"], e["params"]["to"])] += value
    return {k: v for k, v in found.items() if k[1] != "0x" + "0" * 40}


def place(e) -> tuple:
    return e["chain_id"], e["block_number"], e["log_index"]


def by_chain(rows, n: int) -> set:
    """(chain, position, ...) of the first `n` rows of each chain."""
    seen, out = defaultdict(int), set()
    for chain, *rest in rows:
        seen[chain] += 1
        if seen[chain] <= n:
            out.add((chain, seen[chain], *rest))
    return out


def test_block_times_and_finalized_events(spark, root, model):
    got = {(r.chain_id, r.block_number, r.log_index): r.block_timestamp for r in jobs.attach_block_timestamps(spark, root).collect()}
    assert got == {place(e): e["block_timestamp"] for e in model.events}
    final = defaultdict(lambda: -1)
    for h in model.heads:
        final[h["chain_id"]] = max(final[h["chain_id"]], h["finalized_block"] or -1)
    got = sorted((r.chain_id, r.block_number, r.log_index) for r in jobs.filter_finalized(spark, root).collect())
    assert got == [place(e) for e in model.events if e["block_number"] <= final[e["chain_id"]]]


def test_tiers_hold_every_event_once(spark, root, model):
    got = sorted((r.chain_id, r.block_number, r.log_index) for r in jobs.read_hot_and_sealed(spark, root).collect())
    assert got == [place(e) for e in model.table("liquidity_vault__fast_filled")]


def test_routed_logs_are_those_of_known_vaults(spark, root, model):
    want = set()
    for r in model.logs:
        created = model.registry.get((r["chain_id"], r["address"].lower()))
        if created and model.canonical(r) and r["block_number"] >= created[0] and r["topics"]:
            template = model.templates[r["chain_id"]]
            sig = model.events_by_abi[template["abi_name"]].get(r["topics"][0].lower())
            if sig and sig["event_name"] in template["child_events"]:
                want.add((*place(r), sig["event_name"]))
    got = [(r.chain_id, r.block_number, r.log_index, r.event_name) for r in jobs.route_vault_logs(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_newest_rows_and_oldest_pending(spark, root, model):
    newest = sorted(map(place, model.table("liquidity_vault__fast_filled")), reverse=True)
    got = {(r.chain_id, r.position, r.block_number, r.log_index) for r in jobs.recent_rows(spark, root, n=7).collect()}
    assert got == by_chain(newest, 7)
    made = {(e["chain_id"], e["params"]["intentId"]): e["block_timestamp"] for e in model.table("intent_router__intent_created")}
    waiting = sorted((k[0], made[k], k[1]) for k, i in intents(model).items() if i["fast_status"] == "PENDING")
    got = {(r.chain_id, r.position, r.created_at_timestamp, r.id) for r in jobs.oldest_pending(spark, root, n=9).collect()}
    assert got == by_chain(waiting, 9)


def test_holders(spark, root, balances):
    order = sorted(balances, key=lambda k: (k[0], -balances[k], k[1]))
    got = {(r.chain_id, r.rank, r.holder, r.balance) for r in jobs.top_holders(spark, root, n=5).collect()}
    assert got == by_chain(((*k, balances[k]) for k in order), 5)
    holder = order[0][1]
    got = {r.chain_id: r.balance for r in jobs.balance_of(spark, root, f" {holder.upper().replace('X', 'x', 1)} ").collect()}
    assert got == {chain: balances.get((chain, holder), 0) for chain in got} and len(got) == 2


def test_single_rows(spark, root, model):
    fills = model.fills()
    intent = max(f["intent_id"] for f in fills.values())
    first = {}
    for (chain, key), f in fills.items():
        if f["intent_id"] == intent:
            first[chain] = min(first.get(chain, (2**63,)), (f["block_number"], f["log_index"], key, f["vault"]))
    got = {r.chain_id: (r.id, r.vault) for r in jobs.fill_for_intent(spark, root, intent).collect()}
    assert got == {chain: f[2:] for chain, f in first.items()}
    event = model.events[len(model.events) // 2]
    name = f"{event['block_number']:012d}-{event['log_index']:06d}"
    got = [(r.chain_id, r.entity_id, r.table_name, dict(r.params)) for r in jobs.entity_by_id(spark, root, name).collect()]
    assert got == [(event["chain_id"], name, event["table_name"], event["params"])]


def test_sql_reads_and_never_writes(spark, root, model, tmp_path):
    n = jobs.sql_over_views(spark, root, "-- fills\n(SELECT count(*) AS n FROM fills);").first().n
    assert n == len(model.fills())
    target = tmp_path / "written"
    with pytest.raises(ParseException):
        jobs.sql_over_views(
            spark, root, f"WITH t AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM t"
        )
    assert not target.exists()
