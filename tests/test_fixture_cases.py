"""Worked cases of the views' rules on small made-up histories (one vault unless stated)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chainfold.plans import views as V
from chainfold.plans.index import build_index
from chainfold.sources.store import new_run_dir

from .conftest import data_dir
from .encoder import FeedBuilder

CHAIN = 71001
VAULT_A = "0x" + "0" * 39 + "a"
VAULT_B = "0x" + "0" * 39 + "b"
USER = "0x" + "34" * 20
TOKEN_X = "0x" + "58" * 20
TOKEN_Y = "0x" + "59" * 20
POLICY = ["10", "25", "60", "120", "5000", "7500", "9000"]


def iid(n: int) -> str:
    return "0x" + f"{n:064x}"


class History:
    """Made-up events for one chain, block numbers relative to the contracts' start block."""

    def __init__(self, spark):
        self.spark = spark
        self.b = FeedBuilder(spark, data_dir("sf0.001"))
        self.start = self.b.start[(CHAIN, "vault_factory")]
        self.factory = self.b.fixed[(CHAIN, "vault_factory")]
        self.receiver = self.b.fixed[(CHAIN, "settlement_receiver")]
        self.router = self.b.fixed[(CHAIN, "intent_router")]

    def at(self, block: int) -> int:
        return self.start + block

    def vault(self, block=5, vault=VAULT_A, log=0):
        self.b.emit(CHAIN, self.at(block), log, self.factory, "vault_factory", "VaultCreated",
                    {"vault": vault, "owner": USER, "label": "v", "policy": POLICY, "reserveFloorBps": 0,
                     "maxFillBps": 0, "maxExposureBps": 0})

    def ev(self, block, event, values, log=0, vault=VAULT_A):
        self.b.emit(CHAIN, self.at(block), log, vault, "liquidity_vault", event, values)

    def deposit(self, block, assets, log=0):
        self.ev(block, "Deposit", {"caller": USER, "receiver": USER, "assets": assets, "shares": assets}, log)

    def fill(self, block, out, intent=1, log=0, vault=VAULT_A):
        self.ev(block, "FastFilled", {"intentId": iid(intent), "recipient": USER, "signer": USER, "inputAmount": out,
                                      "outputAmount": out, "feeAmount": 0, "feeBps": 1}, log, vault)

    def receiver_event(self, block, event, values, log=0):
        self.b.emit(CHAIN, self.at(block), log, self.receiver, "settlement_receiver", event, values)

    def tables(self):
        if getattr(self, "_tables", None) is None:
            self._tables = build_index(self.spark, self.b.feed(), new_run_dir(self.spark, "case")).tables
        return self._tables


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_snapshots_price_history_with_the_current_policy(spark):
    h = History(spark)
    h.vault()
    h.deposit(6, 1000)
    h.fill(7, 600)
    h.ev(8, "FeePolicyConfigured", {"policy": ["1", "2", "3", "4", "5000", "7500", "9000"]})
    snaps = sorted(V.fee_snapshots(h.tables()).collect(), key=lambda r: r.block_number)
    assert [(r.liquid_balance, r.outstanding_exposure, r.utilisation_bps, r.fee_bps) for r in snaps] == [
        (1000, 0, 0, 1), (400, 600, 6000, 2)]


@pytest.mark.parametrize("deposit,out,util,fee", [(100000, 49996, 5000, 10), (1000, 500, 5000, 25),
                                                  (20000, 1, 0, 10), (100, 150, 15000, 120), (0, 150, 0, 10)])
def test_rounding_and_ladder(spark, deposit, out, util, fee):
    h = History(spark)
    h.vault()
    if deposit:
        h.deposit(6, deposit)
    h.fill(7, out)
    v = one(V.vaults(h.tables()))
    assert (v.utilisation_bps, v.current_fee_bps) == (util, fee)
    assert v.liquid_balance == deposit - out


def test_pending_value_and_oldest_fill(spark):
    h = History(spark)
    h.vault()
    h.fill(7, 100, intent=1)
    h.ev(8, "ReimbursementRecorded", {"intentId": iid(1), "amountReceived": 100, "exposureCleared": 100})
    h.fill(9, 50, intent=2)
    p = one(V.protocol_state(h.tables(), spark).where(f"chain_id = {CHAIN}"))
    assert p.pending_settlement_value == 50
    assert p.oldest_unsettled_timestamp == one(V.fills(h.tables()).where(f"intent_id = '{iid(1)}'")).timestamp


def test_first_settlement_wins_and_both_rows_count(spark):
    h = History(spark)
    h.vault()
    h.b.emit(CHAIN, h.at(10), 0, h.router, "intent_router", "IntentCreated", {
        "intentId": iid(1), "sender": USER, "recipient": USER, "intentVersion": 1, "inputToken": TOKEN_X,
        "amount": 10, "sourceChainId": CHAIN, "destinationChainId": 71002, "maxFeeBps": 5, "deadline": 2**64 - 1,
        "nonce": 2**255 + 1, "tokenOut": "0x" + "00" * 20, "targetMinOut": 0, "settlementRef": iid(9)})
    h.receiver_event(20, "HeldForVault", {"intentId": iid(1), "vault": VAULT_A, "amount": 10})
    h.receiver_event(21, "LpReimbursed", {"intentId": iid(1), "vault": VAULT_A, "amount": 10})
    t = h.tables()
    s = V.settlements(t).collect()
    assert len(s) == 2 and all(r.held_for_vault == VAULT_A for r in s)
    i = one(V.intents(t))
    assert i.settlement_outcome == "HELD_FOR_VAULT"
    assert (i.fast_status, i.canonical_status) == ("PENDING", "SETTLED")
    assert i.deadline == Decimal(2**64 - 1) and i.nonce == str(2**255 + 1)
    assert one(V.protocol_state(t, spark).where(f"chain_id = {CHAIN}")).intents_settled == 2
    assert one(V.pending_intents(V.intents(t))).id == iid(1)


def test_same_block_fills_break_ties_by_log_index(spark):
    h = History(spark)
    h.vault(vault=VAULT_A)
    h.vault(vault=VAULT_B, block=5, log=1)
    h.b.emit(CHAIN, h.at(10), 0, h.router, "intent_router", "IntentCreated", {
        "intentId": iid(1), "sender": USER, "recipient": USER, "intentVersion": 1, "inputToken": TOKEN_X,
        "amount": 10, "sourceChainId": CHAIN, "destinationChainId": CHAIN, "maxFeeBps": 5, "deadline": 1,
        "nonce": 1, "tokenOut": TOKEN_Y, "targetMinOut": 0, "settlementRef": iid(9)})
    h.fill(11, 5, intent=1, log=7, vault=VAULT_B)
    h.fill(11, 5, intent=1, log=3, vault=VAULT_A)
    assert one(V.intents(h.tables())).fill_vault == VAULT_A


def test_swap_amount_skips_overflow_but_token_does_not(spark):
    h = History(spark)
    h.vault()
    h.fill(39, 5, intent=1)
    h.ev(40, "DeliveredViaSwap", {"intentId": iid(1), "tokenOut": TOKEN_X, "amountOut": 10**40})
    h.ev(41, "DeliveredViaSwap", {"intentId": iid(1), "tokenOut": TOKEN_Y, "amountOut": 5})
    f = one(V.fills(h.tables()))
    assert (f.delivered_via, f.token_out, f.amount_out) == ("SWAP", TOKEN_X, 5)


def test_overflowing_amounts_leave_sums_but_count(spark):
    h = History(spark)
    h.vault()
    h.fill(7, 10**40, intent=1)
    h.fill(8, 5, intent=2)
    h.ev(9, "FeesAccrued", {"intentId": iid(1), "toProtocol": 3, "toLps": 10**40})
    h.ev(10, "FeesAccrued", {"intentId": iid(2), "toProtocol": 1, "toLps": 2})
    f = one(V.vault_flows(h.tables()))
    assert (f.outstanding_exposure, f.fill_count, f.accrued_protocol_fees, f.total_fees_earned) == (5, 2, 4, 3)


def test_updated_at_rules(spark):
    h = History(spark)
    h.vault()
    h.ev(11, "FeesAccrued", {"intentId": iid(1), "toProtocol": 1, "toLps": 1})
    h.deposit(12, 100)
    h.ev(13, "FeePolicyConfigured", {"policy": POLICY})
    t = h.tables()
    f = one(V.vault_flows(t))
    assert (f.liquid_balance, f.updated_at_block) == (100, h.at(12))
    assert one(V.protocol_state(t, spark).where(f"chain_id = {CHAIN}")).updated_at_block == h.at(11)


def test_first_vault_ties_by_id_and_idle_vault(spark):
    h = History(spark)
    h.vault(vault=VAULT_B, log=0)
    h.vault(vault=VAULT_A, log=1)
    t = h.tables()
    assert one(V.first_vault(V.vaults(t))).id == VAULT_A
    for v in V.vaults(t).collect():
        assert (v.liquid_balance, v.current_fee_bps, v.paused, v.updated_at_block) == (0, 10, False, h.at(5))
    assert V.fee_snapshots(t).count() == 0


WIDE = 9 * 10**37


def test_utilisation_past_a_bigint_is_unknown_at_the_critical_fee(spark):
    h = History(spark)
    h.vault()
    h.deposit(6, 1)
    h.fill(7, 10**20)
    h.ev(8, "ReimbursementRecorded", {"intentId": iid(1), "amountReceived": 0, "exposureCleared": 0})
    v = one(V.vaults(h.tables()))
    assert (v.liquid_balance, v.utilisation_bps, v.current_fee_bps) == (1 - 10**20, None, 120)
