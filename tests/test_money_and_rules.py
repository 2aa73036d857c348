"""Limits, backtests, books, router rules and money trails against plain Python.

Both read the test tables and a made-up history in which every event kind holds random values.
"""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chainfold.functions.columns import ZERO_ADDRESS, share_of
from chainfold.plans import books, capital, crosschain, pricing, router_rules, views
from chainfold.plans.index import open_index
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import Feed
from chainfold.sources.store import EventTables, new_run_dir

from .conftest import data_dir
from .model import Model, utilisation, vault_fee

SCHEMA = (
    "table_name string, chain_id bigint, block_number bigint, log_index bigint, transaction_hash string, address string, "
    "params map<string,string>, block_timestamp bigint, block_hash string"
)
LADDERS = ((10, 25, 60, 120, 5000, 7500, 9000), (5, 30, 90, 200, 4000, 7000, 8500))
FILLED, CREATED = "liquidity_vault__fast_filled", "intent_router__intent_created"


def made_up_events(catalogue: Catalogue, seed: int) -> list[dict]:
    """A random history on two chains: few users, vaults and intents, so that their events meet."""
    rnd = random.Random(seed)
    vaults, users = [f"0xv{i}" for i in range(4)], ["0xa", "0xb", ZERO_ADDRESS]
    amounts = ["0", "1", "99", "100", "101", "5000", "123456789", str(10**30), "9" * 39]
    specs = catalogue.table_specs()
    kinds = [s for s in specs if s.name != "vault_factory__vault_created"]
    weights = [6 if s.name in (FILLED, CREATED) or s.event_name in ("Deposit", "Transfer") else 1 for s in kinds]

    def value(name: str, kind: str, spec) -> str:
        if name in ("destinationChainId", "chainId"):
            return rnd.choice(["1", "2", "3", "9" * 40])
        if name == "vault" or spec.event_name == "Transfer" and kind == "address":
            return rnd.choice(vaults + users[:1])
        if kind == "bytes32":
            return f"0xi{rnd.randrange(60)}"
        if kind == "bool":
            return rnd.choice(["true", "false"])
        if kind.startswith("("):
            return json.dumps([str(rnd.choice([0, 10, 30, 5000, 9000])) for _ in range(7)])
        if kind == "address":
            return rnd.choice(users)
        small = {"uint8": ["1"], "uint16": ["0", "5", "30", "2500", "10000", "10001"], "uint64": ["0", "600000", str(2**64 - 1)]}
        return rnd.choice(small.get(kind, amounts))

    out = []
    creation = next(s for s in specs if s.name == "vault_factory__vault_created")
    plan = [(creation, c, v) for c in (1, 2) for v in vaults] + [
        (s, rnd.choice([1, 1, 2]), None) for s in rnd.choices(kinds, weights, k=900)
    ]
    for log_index, (spec, chain, vault) in enumerate(plan):
        block = rnd.randrange(120) * 251
        params = {n: value(n, k, spec) for n, k in zip(spec.names, spec.types)} | ({"vault": vault} if vault else {})
        address = rnd.choice(vaults) if spec.alias == "liquidity_vault" else f"0x{spec.alias}"
        out.append({
            "table_name": spec.name, "chain_id": chain, "block_number": block, "log_index": log_index, "transaction_hash": f"0xt{block}",
            "address": address, "params": params, "block_timestamp": block * 40, "block_hash": "0x",
        })
    return sorted(out, key=lambda e: (e["chain_id"], *position(e)))


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made up"])
def history(request, spark):
    """(typed tables, latest block times, events in chain order)"""
    if request.param != "made up":
        root = data_dir(request.param)
        index, model = open_index(spark, root), Model(root)
        return index.tables, index.feed.blocks, model.events
    feed = Feed.from_dir(spark, data_dir("sf0.001"))
    catalogue = Catalogue.load(feed.contracts, feed.signatures)
    events = made_up_events(catalogue, 5)
    rows = spark.createDataFrame([tuple(e[c.split()[0]] for c in SCHEMA.split(", ")) for e in events], SCHEMA).checkpoint()
    blocks = spark.createDataFrame([(1, 2_000_000), (1, 5), (2, 1_300_000)], "chain_id bigint, block_timestamp bigint")
    return EventTables(rows, catalogue), blocks, events


def num(text: str) -> int | None:
    """A number of up to 38 digits; longer ones are unknown."""
    return int(text) if text is not None and len(text) <= 38 else None


def position(e) -> tuple:
    return e["block_number"], e["log_index"]


def identity(e) -> str:
    return f"{e['transaction_hash']}-{e['log_index']}"


def moved(e) -> tuple | None:
    """What an event adds to its vault's liquid money and exposure."""
    p = e["params"]
    amount = {k: num(v) or 0 for k, v in p.items() if k in ("assets", "outputAmount", "amountReceived", "exposureCleared")}
    match e["table_name"]:
        case "liquidity_vault__deposit":
            return amount["assets"], 0
        case "liquidity_vault__withdraw":
            return -amount["assets"], 0
        case "liquidity_vault__fast_filled":
            return -amount["outputAmount"], amount["outputAmount"]
        case "liquidity_vault__reimbursement_recorded":
            return amount["amountReceived"], -amount["exposureCleared"]


def vault_histories(events) -> dict:
    out = {(e["chain_id"], e["params"]["vault"]): [] for e in events if e["table_name"] == "vault_factory__vault_created"}
    for e in events:
        if e["table_name"].startswith("liquidity_vault__") and (e["chain_id"], e["address"]) in out:
            out[e["chain_id"], e["address"]].append(e)
    return out


def fill_states(events):
    """Every fill with its vault's balances, ladder, limits and pause just before it."""
    first = {}
    for e in events:
        if e["table_name"] == "vault_factory__vault_created":
            first.setdefault((e["chain_id"], e["params"]["vault"]), e)
    for key, own in vault_histories(events).items():
        now, versions = dict(first[key]["params"]), []
        for e in sorted([first[key], *(e for e in own if e["table_name"].endswith("configured"))], key=position):
            now |= e["params"] if e is not first[key] else {}
            versions.append((position(e), dict(now)))
        liquid = exposure = 0
        paused = False
        for e in own:
            if e["table_name"] == "liquidity_vault__paused_set":
                paused = e["params"]["paused"] == "true"
            if e["table_name"] == FILLED:
                yield e, liquid, exposure, ([v for at, v in versions if at < position(e)] or [versions[0][1]])[-1], paused
            if change := moved(e):
                liquid, exposure = liquid + change[0], exposure + change[1]


def test_limit_breaches(history):
    t, _, events = history
    want = set()
    for e, liquid, exposure, policy, paused in fill_states(events):
        out, whole = num(e["params"]["outputAmount"]), liquid + exposure
        broken = {"PAUSED": None} if paused else {}
        if out is not None:
            fill, exposed, floor = (int(policy[k]) for k in ("maxFillBps", "maxExposureBps", "reserveFloorBps"))
            broken |= {"MAX_FILL": fill} if out > Fraction(whole * fill, 10_000) else {}
            broken |= {"MAX_EXPOSURE": exposed} if exposure + out > Fraction(whole * exposed, 10_000) else {}
            broken |= {"RESERVE_FLOOR": floor} if liquid - out < Fraction(whole * floor, 10_000) else {}
        want |= {(e["chain_id"], identity(e), name, e["address"], bps, e["block_timestamp"]) for name, bps in broken.items()}
    rows = pricing.vault_limit_breaches(t).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_shares_of_wide_amounts(spark):
    amounts = [s * a for s in (1, -1) for a in (0, 1, 9_999, 10_001, 10**20 + 7, 10**37 + 3, 10**38 - 1)]
    cases = [(Decimal(a), b) for a in amounts for b in (0, 1, 3_333, 10_000, 65_535)]
    df = spark.createDataFrame(cases, "a decimal(38,0), b bigint").select("a", "b", share_of(F.col("a"), F.col("b")).alias("s"))
    for a, b, s in df.collect():
        exact = int(a) * b // 10_000
        assert s == exact if abs(exact) < 10**38 else s is None


def test_fee_backtest(history):
    t, _, events = history
    ceilings = {}
    for e in sorted((e for e in events if e["table_name"] == CREATED), key=lambda e: (e["chain_id"], *position(e))):
        ceilings.setdefault((e["params"]["destinationChainId"], e["params"]["intentId"]), int(e["params"]["maxFeeBps"]))
    want = defaultdict(lambda: [0, 0, 0.0, 0])
    for e, liquid, exposure, _, _ in fill_states(events):
        for i, ladder in enumerate(LADDERS, 1):
            row, p = want[e["chain_id"], e["address"], i], e["params"]
            rate = vault_fee(list(ladder), utilisation(liquid, exposure)[1])
            lost = rate > ceilings.get((str(e["chain_id"]), p["intentId"]), rate)
            row[0] += 1
            row[1] += lost
            row[2] += 0 if lost else float(num(p["inputAmount"]) or 0) * rate / 10_000
            row[3] += num(p["feeAmount"]) or 0
    got = {tuple(r[:3]): list(r[3:]) for r in pricing.fee_policy_backtest(t, LADDERS).collect()}
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        assert [got[key][i] for i in (0, 1, 3)] == [row[i] for i in (0, 1, 3)] and got[key][2] == pytest.approx(row[2])


def latest_times(blocks) -> dict:
    return {r[0]: r[1] for r in blocks.groupBy("chain_id").agg(F.max("block_timestamp")).collect()}


def test_exposure_ages(history):
    t, blocks, events = history
    open_, first, now = defaultdict(int), {}, latest_times(blocks)
    for e in events:
        key = e["chain_id"], e["address"], e["params"].get("intentId")
        if e["table_name"] == FILLED:
            first.setdefault(key, e["block_timestamp"])
        if e["table_name"] in (FILLED, "liquidity_vault__reimbursement_recorded"):
            open_[key] += moved(e)[1]
    want = {}
    for key, since in first.items():
        if open_[key] > 0:
            age = now[key[0]] - since
            band = "lt_1h" if age < 3600 else "1h_1d" if age < 86400 else "1d_7d" if age < 604800 else "ge_7d"
            n, amount, oldest = want.get((*key[:2], band), (0, 0, since))
            want[*key[:2], band] = n + 1, amount + open_[key], min(oldest, since)
    assert {tuple(r[:3]): tuple(r[3:]) for r in capital.exposure_aging(t, blocks).collect()} == want and want


@pytest.mark.parametrize("bucket_blocks", [700, 10_000])
def test_daily_yields(history, bucket_blocks):
    t, blocks, events = history
    now, want = latest_times(blocks), {}
    for key, own in vault_histories(events).items():
        fees, moves, total = defaultdict(int), [], 0
        for e in own:
            if e["table_name"] == "liquidity_vault__fees_accrued":
                fees[e["block_timestamp"] // 86400] += num(e["params"]["toLps"]) or 0
            if change := moved(e):
                total += sum(change)
                moves.append((e["block_timestamp"], total))
        held = defaultdict(lambda: [0, 0])
        for (since, money), (until, _) in zip(moves, [*moves[1:], (now[key[0]], None)]):
            while since < until:
                end = min(until, (since // 86400 + 1) * 86400)
                held[since // 86400][0] += end - since
                held[since // 86400][1] += money * (end - since)
                since = end
        for day, (seconds, area) in held.items():
            mean = area / seconds
            rate = float(fees[day]) / mean * 31_536_000 / seconds if mean > 0 else None
            want[*key, date(1970, 1, 1) + timedelta(day)] = seconds, mean, fees[day], rate
    got = {tuple(r[:3]): tuple(r[3:]) for r in capital.vault_yield_daily(t, blocks, bucket_blocks=bucket_blocks).collect()}
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        assert got[key][0] == row[0] and got[key][2] == row[2]
        assert got[key][1] == pytest.approx(row[1], rel=1e-9)
        assert got[key][3] == (None if row[3] is None else pytest.approx(row[3], rel=1e-9))


def test_books(history, spark):
    t, _, events = history
    items = {}
    for e in events:  # the vaults' own entries first
        p, chain, tx = e["params"], e["chain_id"], e["transaction_hash"]
        kind = {"deposit": ("DEPOSIT", "assets"), "withdraw": ("WITHDRAW", "assets"), "reimbursement_recorded": ("REIMBURSEMENT", "amountReceived")}
        book, amount = kind.get(e["table_name"].removeprefix("liquidity_vault__"), (None, None))
        if book:
            items.setdefault((chain, e["address"], book, p["intentId"] if book == "REIMBURSEMENT" else tx), [0, 0])[0] += num(p[amount]) or 0
    for e in events:
        p, chain, tx = e["params"], e["chain_id"], e["transaction_hash"]
        if e["table_name"] == "settlement_asset__transfer":
            for key in ((chain, p["to"], "DEPOSIT", tx), (chain, p["from"], "WITHDRAW", tx)):
                if key in items:
                    items[key][1] += num(p["value"]) or 0
        elif e["table_name"].endswith("__lp_reimbursed"):
            items.setdefault((chain, p["vault"], "REIMBURSEMENT", p["intentId"]), [0, 0])[1] += num(p["amount"]) or 0
    want = {(*vault, book): [0, 0, 0, 0] for vault in vault_histories(events) for book in books.BOOKS}
    items = {k: v for k, v in items.items() if k[:3] in want}
    for key, (booked, other) in items.items():
        row = want[key[:3]]
        want[key[:3]] = [row[0] + 1, row[1] + (booked != other), row[2] + booked, row[3] + other]
    out = new_run_dir(spark, "books")
    assert {tuple(r[:3]): list(r[3:]) for r in books.reconcile_vault_books(t, out).collect()} == want and items
    wrong = {(r.chain_id, r.vault, r.book, r.item): [r.booked, r.moved] for r in spark.read.parquet(f"{out}/mismatches").collect()}
    assert wrong == {k: v for k, v in items.items() if v[0] != v[1]}


@pytest.mark.parametrize("bucket_blocks", [700, 10_000])
def test_router_rules(history, bucket_blocks):
    t, _, events = history
    want, now, used, in_flight = set(), {}, set(), Counter()
    for e in events:
        alias, _, kind = e["table_name"].partition("__")
        p, chain = e["params"], e["chain_id"]
        if alias != "intent_router":
            continue
        if kind == "destination_configured":
            now[chain, "to", p["chainId"]] = p["receiver"]
        elif kind != "intent_created":
            now[chain, kind] = p
            if kind == "in_flight_released":
                in_flight[chain] -= num(p["amount"]) or 0
        else:
            in_flight[chain] += num(p["amount"]) or 0
            limits, target = now.get((chain, "limits_configured")), p["destinationChainId"]
            cap = num(limits["maxInFlightValue"]) if limits else None
            rules = {
                "ROUTER_PAUSED": now.get((chain, "paused_set"), {}).get("paused") == "true",
                "TRADE_INTENTS_DISABLED": p["tokenOut"] != ZERO_ADDRESS
                and now.get((chain, "trade_intents_allowed_set"), {}).get("allowed") == "false",
                "INTENT_AMOUNT_ABOVE_CAP": limits is not None and int(p["amount"]) > int(limits["maxIntentAmount"]),
                "IN_FLIGHT_CAP_EXCEEDED": cap is not None and in_flight[chain] > cap,
                "DESTINATION_NOT_ALLOWED": now.get((chain, "to", target), ZERO_ADDRESS) == ZERO_ADDRESS,
                "DESTINATION_IS_SOURCE_CHAIN": int(target) == chain,
                "DEADLINE_IN_PAST": int(p["deadline"]) < e["block_timestamp"],
                "FEE_CEILING_ABOVE_DENOMINATOR": int(p["maxFeeBps"]) > 10_000,
                "NONCE_ALREADY_USED": (chain, p["sender"], p["nonce"]) in used,
                "ZERO_AMOUNT": int(p["amount"]) == 0,
            }
            used.add((chain, p["sender"], p["nonce"]))
            want |= {(chain, *position(e), r, p["intentId"], p["sender"], e["block_timestamp"]) for r, broken in rules.items() if broken}
    rows = router_rules.router_rule_audit(t, bucket_blocks).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def merged(t):
    fills, settlements = views.fills(t), views.settlements(t)
    return crosschain.merge_cross_chain(views.intents(t, fills, settlements), fills, settlements), fills, settlements


def test_money_trails(history):
    t, _, events = history
    by_intent = defaultdict(list)
    for e in events:
        by_intent[str(e["chain_id"]), e["params"].get("intentId")].append(e)
    want = Counter()
    for i in (e for e in events if e["table_name"] == CREATED):
        p, sums, n = i["params"], Counter(), Counter()
        for e in by_intent[p["destinationChainId"], p["intentId"]]:
            alias, _, kind = e["table_name"].partition("__")
            if alias != "intent_router":
                n[kind] += 1
                amount = num(e["params"].get({"fast_filled": "outputAmount"}.get(kind, "amount")))
                parts = [num(e["params"][k]) for k in ("toProtocol", "toLps")] if kind == "fees_accrued" else [amount]
                sums[kind] += 0 if None in parts else sum(parts)
        fills, fallbacks, repaid, held = (n[k] for k in ("fast_filled", "recipient_paid_by_fallback", "lp_reimbursed", "held_for_vault"))
        finding = (
            "PAID_TWICE" if fills + fallbacks > 1 else "REPAID_TWICE" if repaid > 1 else "UNPAID" if not fills + fallbacks
            else "HELD" if fills and held and not repaid else "NOT_REIMBURSED" if fills and not repaid else "COMPLETE"
        )
        amounts = (sums[k] for k in ("fast_filled", "recipient_paid_by_fallback", "lp_reimbursed", "held_for_vault", "fees_accrued"))
        want[i["chain_id"], p["intentId"], num(p["destinationChainId"]), num(p["amount"]), *amounts, finding] += 1
    rows = crosschain.intent_money_trail(*merged(t), t.table("liquidity_vault__fees_accrued")).collect()
    assert Counter(tuple(r) for r in rows) == want and want


def test_trades(history):
    t, _, events = history
    deliveries = {(r.chain_id, r.id): r for r in views.fills(t).collect()}
    first = {}
    for e in events:
        if e["table_name"] == FILLED:
            first.setdefault((str(e["chain_id"]), e["params"]["intentId"]), deliveries[e["chain_id"], identity(e)])
    want = defaultdict(lambda: [0] * 6)
    for p in (e["params"] for e in events if e["table_name"] == CREATED and e["params"]["tokenOut"] != ZERO_ADDRESS):
        row, fill = want[num(p["destinationChainId"]), p["tokenOut"]], first.get((p["destinationChainId"], p["intentId"]))
        swapped = fill is not None and fill.delivered_via == "SWAP"
        out, least = int(fill.amount_out) if swapped and fill.amount_out is not None else None, num(p["targetMinOut"])
        short = None not in (out, least) and out < least
        for i, n in enumerate((1, fill is not None, swapped, fill is not None and fill.delivered_via == "SWAP_FALLBACK", short, out or 0)):
            row[i] += n
    assert {tuple(r[:2]): list(r[2:]) for r in crosschain.trade_execution(merged(t)[0]).collect()} == want and want
