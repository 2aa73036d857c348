"""Fees, earnings, candidates and the router's history against plain Python."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from chainfold import jobs
from chainfold.plans.earnings import lp_fee_earnings, router_in_flight_history
from chainfold.plans.index import open_index
from chainfold.plans.pricing import fill_candidates

from .conftest import data_dir
from .model import Model, num, utilisation, vault_fee

VAULT = "liquidity_vault__"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark):
    root = data_dir(request.param)
    return spark, root, Model(root)


def position(event) -> tuple:
    return event["block_number"], event["log_index"]


def by_vault(model: Model) -> dict:
    """Every known vault's events in chain order."""
    out = {(e["chain_id"], e["params"]["vault"]): [] for e in model.table("vault_factory__vault_created")}
    for e in model.events:  # already in order
        if e["table_name"].startswith(VAULT) and (e["chain_id"], e["address"]) in out:
            out[e["chain_id"], e["address"]].append(e)
    return out


def test_fill_fees_match_the_ladder_of_the_time(both):
    spark, root, model = both
    created = {(e["chain_id"], e["params"]["vault"]): e for e in reversed(model.table("vault_factory__vault_created"))}
    want = {}
    for key, events in by_vault(model).items():
        creation = created[key]
        starts = [creation, *(e for e in events if e["table_name"].endswith("configured"))]
        versions, policy = [], None
        for e in sorted(starts, key=position):
            if e["table_name"] == f"{VAULT}fee_policy_configured":
                policy = e["params"]["policy"]
            versions.append((position(e), policy or creation["params"]["policy"]))
        liquid = exposure = Decimal(0)
        for e in events:
            p = e["params"]
            name = e["table_name"].removeprefix(VAULT)
            if name == "fast_filled":
                known = [v for at, v in versions if at < position(e)]
                bps, ratio = utilisation(liquid, exposure)
                due = vault_fee([int(x) for x in json.loads(known[-1] if known else versions[0][1])], ratio)
                fee = int(p["feeBps"])
                want[e["chain_id"], f"{e['transaction_hash']}-{e['log_index']}"] = (key[1], liquid, exposure, bps, due, fee, fee - due)
                liquid -= num(p["outputAmount"]) or 0
                exposure += num(p["outputAmount"]) or 0
            elif name == "deposit":
                liquid += num(p["assets"]) or 0
            elif name == "withdraw":
                liquid -= num(p["assets"]) or 0
            elif name == "reimbursement_recorded":
                liquid += num(p["amountReceived"]) or 0
                exposure -= num(p["exposureCleared"]) or 0
    got = {(r.chain_id, r.fill_id): tuple(r[2:]) for r in jobs.fill_fee_vs_ladder(spark, root).collect()}
    assert got == want and want


def earned(events: list) -> dict:
    """Fees of one vault by holder, split at every accrual."""
    shares, out = defaultdict(int), defaultdict(Fraction)
    for e in events:
        p = e["params"]
        if e["table_name"] == f"{VAULT}deposit":
            shares[p["receiver"]] += int(num(p["shares"]) or 0)
        elif e["table_name"] == f"{VAULT}withdraw":
            shares[p["shareOwner"]] -= int(num(p["shares"]) or 0)
        elif e["table_name"] == f"{VAULT}fees_accrued" and num(p["toLps"]):
            held = {h: s for h, s in shares.items() if s > 0}
            for h, s in held.items():
                out[h] += Fraction(int(p["toLps"]) * s, sum(held.values()))
            if not held:
                out[None] += int(p["toLps"])
    return out


@pytest.mark.parametrize("bucket_blocks", [500, 10_000])
def test_earnings_match_a_split_at_every_fee(both, bucket_blocks):
    spark, root, model = both
    want = {(*key, h): float(v) for key, events in by_vault(model).items() for h, v in earned(events).items()}
    rows = lp_fee_earnings(open_index(spark, root).tables, bucket_blocks=bucket_blocks).collect()
    got = {(r.chain_id, r.vault, r.holder): r.earned for r in rows}
    assert len(rows) == len(got) and got == pytest.approx(want, rel=1e-9) and want


@pytest.mark.parametrize("bucket_blocks", [1000, 10_000])
def test_router_history_matches(both, bucket_blocks):
    spark, root, model = both
    want, state = {}, defaultdict(lambda: [Decimal(0), None])
    for e in model.events:
        name, _, kind = e["table_name"].partition("__")
        if name != "intent_router":
            continue
        now = state[e["chain_id"]]
        if kind == "limits_configured":
            now[1] = num(e["params"]["maxInFlightValue"])
        elif kind in ("intent_created", "in_flight_released"):
            amount = num(e["params"]["amount"])
            change = amount if kind == "intent_created" or amount is None else -amount
            now[0] += change or 0
            over = None if now[1] is None else now[0] > now[1]
            want[e["chain_id"], *position(e)] = (e["block_timestamp"], e["params"]["intentId"], change, *now, over)
    rows = router_in_flight_history(open_index(spark, root).tables, bucket_blocks).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and want


def answers(intents: list, vaults: list) -> dict:
    """Candidates of every intent, found by looking at each vault."""
    out = {}
    for i in intents:
        fit = {
            (v.current_fee_bps, v.id) for v in vaults
            if i.amount is not None and v.chain_id == i.destination_chain_id and not v.paused
            and v.liquid_balance >= i.amount and v.current_fee_bps <= i.max_fee_bps
        }
        fee, vault = min(fit, default=(None, None))
        out[i.source_chain_id, i.id] = len(fit), vault, fee
    return out


def test_candidates_match_on_the_tables(both):
    spark, root, _ = both
    merged = jobs.merge_cross_chain(spark, root).where("fast_status = 'PENDING' and canonical_status = 'PENDING'")
    columns = ["source_chain_id", "id", "destination_chain_id", "amount", "max_fee_bps", "deadline"]
    intents = jobs.intents(spark, root).drop("source_chain_id", "destination_chain_id").withColumnRenamed("chain_id", "source_chain_id")
    intents = merged.select("source_chain_id", "id", "destination_chain_id").join(intents, ["source_chain_id", "id"]).select(*columns).collect()
    found = jobs.fill_candidates(spark, root).collect()
    assert sorted(map(str, (r[:6] for r in found))) == sorted(map(str, (tuple(r) for r in intents)))
    assert {(r.source_chain_id, r.id): tuple(r[6:]) for r in found} == answers(intents, jobs.vaults(spark, root).collect())


def test_candidates_with_ties_and_odd_values(spark):
    rnd = random.Random(8)  # made-up vaults and intents with few distinct amounts and fees
    money = [Decimal(m) for m in (-5, 0, 1, 99, 100, 101, 10**12, 10**37)]
    vaults = [(c, f"v{i:03}", rnd.choice(money), rnd.choice([0, 1, 7, 8, 30, 65535]), rnd.random() < 0.1) for c in (1, 2) for i in range(120)]
    asked = [*money[1:], None]
    intents = [
        (1, f"i{i}", rnd.choice([Decimal(1), Decimal(2), Decimal(3), Decimal(10**30), None]), rnd.choice(asked), rnd.choice([0, 6, 7, 30, 31, 65535]), Decimal(9))
        for i in range(400)
    ]
    v = spark.createDataFrame(vaults, "chain_id long, id string, liquid_balance decimal(38,0), current_fee_bps long, paused boolean")
    i = spark.createDataFrame(
        intents, "source_chain_id long, id string, destination_chain_id decimal(38,0), amount decimal(38,0), max_fee_bps long, deadline decimal(20,0)"
    )
    found = {(r.source_chain_id, r.id): tuple(r[6:]) for r in fill_candidates(i, v).collect()}
    assert found == answers(i.collect(), v.collect())
