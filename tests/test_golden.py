"""Golden cases on made-up feeds: decoding edge values and the views' documented rules."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainfold.functions.columns import utilisation_bps
from chainfold.plans import views as V
from chainfold.plans.index import build_index, lazy_index
from chainfold.sources.store import new_run_dir

from .conftest import data_dir
from .encoder import FeedBuilder

CHAIN = 71001
VAULT = "0x" + "ab" * 20
HOUSE = "0x" + "cd" * 20
USER = "0x" + "12" * 20


def intent(n: int) -> str:
    return "0x" + f"{n:064x}"


@pytest.fixture(scope="module")
def builder(spark):
    return FeedBuilder(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def golden(spark, builder):
    """A made-up chain history exercising the documented edge cases."""
    b = builder
    factory = b.fixed[(CHAIN, "vault_factory")]
    start = b.start[(CHAIN, "vault_factory")]
    policy = ["10", "25", "60", "120", "5000", "7500", "9000"]
    label = "  Ωmega​ Vault 🚀 "
    # a vault-shaped log in the creation block, before the creation log
    b.emit(CHAIN, start + 10, 1, VAULT, "liquidity_vault", "Deposit",
           {"caller": USER, "receiver": USER, "assets": 1000, "shares": 1000})
    b.emit(CHAIN, start + 10, 2, factory, "vault_factory", "VaultCreated",
           {"vault": VAULT, "owner": USER, "label": label, "policy": policy, "reserveFloorBps": 100,
            "maxFillBps": 2000, "maxExposureBps": 8000})
    b.emit(CHAIN, start + 11, 0, factory, "vault_factory", "VaultCreated",
           {"vault": HOUSE, "owner": USER, "label": "", "policy": policy, "reserveFloorBps": 100,
            "maxFillBps": 2000, "maxExposureBps": 8000})
    # an amount past 38 digits drops out of sums but the fill still counts
    huge = 10**40 + 7
    b.emit(CHAIN, start + 20, 0, VAULT, "liquidity_vault", "FastFilled",
           {"intentId": intent(1), "recipient": USER, "signer": USER, "inputAmount": 500, "outputAmount": huge,
            "feeAmount": 1, "feeBps": 5})
    b.emit(CHAIN, start + 21, 0, VAULT, "liquidity_vault", "FastFilled",
           {"intentId": intent(2), "recipient": USER, "signer": USER, "inputAmount": 500, "outputAmount": 400,
            "feeAmount": 1, "feeBps": 5})
    # both swap events for intent 2: label prefers the fallback, amounts prefer the swap
    b.emit(CHAIN, start + 21, 1, VAULT, "liquidity_vault", "SwapFellBack",
           {"intentId": intent(2), "tokenOut": HOUSE, "usdcDelivered": 399})
    b.emit(CHAIN, start + 22, 0, HOUSE, "liquidity_vault", "DeliveredViaSwap",
           {"intentId": intent(2), "tokenOut": USER, "amountOut": 398})
    # a malformed copy (truncated data) and an orphaned copy of a deposit
    b.emit(CHAIN, start + 23, 0, VAULT, "liquidity_vault", "Deposit",
           {"caller": USER, "receiver": USER, "assets": 5, "shares": 5}, data="0x" + "00" * 40)
    b.emit(CHAIN, start + 24, 0, VAULT, "liquidity_vault", "Deposit",
           {"caller": USER, "receiver": USER, "assets": 7, "shares": 7}, block_hash="0x" + "ee" * 32)
    # settlement asset: a self-transfer nets to zero and counts once
    asset = b.fixed[(CHAIN, "settlement_asset")]
    b.emit(CHAIN, start + 25, 0, asset, "erc20", "Transfer", {"from": USER, "to": USER, "value": 50})
    b.emit(CHAIN, start + 25, 1, asset, "erc20", "Transfer", {"from": HOUSE, "to": USER, "value": 30})
    return lazy_index(spark, b.feed())


def test_decoding_edge_values(golden):
    rows = {(r.table_name, r.log_index): dict(r.params) for r in golden.tables.events.collect()}
    fills = {r.params["intentId"]: dict(r.params) for r in golden.tables.rows("liquidity_vault__fast_filled").collect()}
    created = rows[("vault_factory__vault_created", 2)]
    assert created["label"] == "  Ωmega​ Vault 🚀 "
    assert created["policy"] == '["10","25","60","120","5000","7500","9000"]'
    assert fills[intent(1)]["outputAmount"] == str(10**40 + 7)


def test_creation_block_logs_route_and_rejects_are_dropped(golden):
    q = {r.reason for r in golden.run.quarantine().collect()}
    assert q == {"MALFORMED", "ORPHANED"}
    deposits = golden.tables.table("liquidity_vault__deposit").collect()
    assert [d.assets for d in deposits] == ["1000"]


def test_vault_flows_skip_overflow_but_count_fill(golden):
    flows = {r.vault: r for r in V.vault_flows(golden.tables).collect()}
    v = flows[VAULT]
    assert v.fill_count == 2
    assert v.outstanding_exposure == Decimal(400)
    assert v.liquid_balance == Decimal(1000 - 400)


def test_fill_delivery_precedence(golden):
    f = {r.intent_id: r for r in V.fills(golden.tables).collect()}
    assert f[intent(2)].delivered_via == "SWAP_FALLBACK"
    assert f[intent(2)].amount_out == Decimal(398)
    assert f[intent(2)].token_out == USER
    assert f[intent(1)].delivered_via == "USDC" and f[intent(1)].output_amount is None


def test_protocol_state_without_events(spark, builder):
    empty = FeedBuilder(spark, data_dir("sf0.001"))
    ix = lazy_index(spark, empty.feed())
    rows = V.protocol_state(ix.tables, spark).collect()
    assert {r.chain_id for r in rows} == {71001, 71002}
    for r in rows:
        assert r.intents_created == 0 and r.pending_settlement_value == 0
        assert r.oldest_unsettled_timestamp == 0 and r.updated_at_block is None


def test_utilisation_half_even_and_ladder_on_unrounded(spark):
    cases = [(19999, 1, 0), (19997, 3, 2), (10000, 10000, 5000), (3, 1, 2500), (0, 0, 0), (-5, 3, 0)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in cases], "l decimal(38,0), e decimal(38,0)")
    got = [r.u for r in df.select(utilisation_bps(F.col("l"), F.col("e")).alias("u")).collect()]
    assert got == [c for _, _, c in cases]
    # r = 4999.5 rounds to 5000 but stays below a 5000 threshold
    df = spark.createDataFrame([(Decimal(10001), Decimal(9999))], "l decimal(38,0), e decimal(38,0)")
    row = df.select(utilisation_bps(F.col("l"), F.col("e")).alias("u")).first()
    assert row.u == 5000


def test_empty_table_keeps_schema(golden):
    t = golden.tables.table("intent_router__limits_configured")
    assert t.count() == 0
    assert "maxIntentAmount_dec" in t.columns and "_seq" in t.columns


def test_views_read_the_store_on_the_jvm(spark, golden):
    ix = build_index(spark, golden.feed, new_run_dir(spark, "golden"))
    plan = V.vaults(ix.tables)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # the table name reaches the scan as a partition filter
    assert "PartitionFilters: [isnotnull(table_name" in plan
    assert {r.id for r in V.vaults(ix.tables).collect()} == {VAULT, HOUSE}
