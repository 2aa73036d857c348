"""The ten entity views of the protocol, as DataFrame plans over the typed event tables.

All views are per chain (every key starts with chain_id). "Earliest" and
"latest" order by chain position (block_number, log_index), packed into `_seq`.
Sibling aggregates over several event tables are computed as one union, one
grouping and one join, rather than one join per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.functions.columns import (
    NUM_TYPE,
    ZERO_ADDRESS,
    event_id,
    fee_for_tier,
    minus,
    negated,
    plus,
    rounded_utilisation,
    sum0,
    text_flag,
    tier_at,
    utilisation_floor,
)
from chainfold.operators.chain_order import BUCKET_BLOCKS, running
from chainfold.sources.store import EventTables

POLICY_FIELDS = (
    "policy_baseFeeBps", "policy_midFeeBps", "policy_highFeeBps", "policy_criticalFeeBps",
    "policy_midThresholdBps", "policy_highThresholdBps", "policy_criticalThresholdBps",
)
LIMIT_FIELDS = ("reserve_floor_bps", "max_fill_bps", "max_exposure_bps")
FACTORY = "vault_factory"
VAULT = "liquidity_vault"
ROUTER = "intent_router"
RECEIVER_ABI = "settlement_receiver"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _policy_fields(json_text: Column) -> list[Column]:
    arr = F.from_json(json_text, "array<string>")
    return [F.get(arr, i).try_cast("bigint").alias(name) for i, name in enumerate(POLICY_FIELDS)]


def _latest(value: Column, name: str) -> Column:
    """Value of the latest event (by position) among those carrying one."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("_seq"))).alias(name)


def _earliest(value: Column, name: str, where: Column | None = None) -> Column:
    cond = value.isNotNull() if where is None else (where & value.isNotNull())
    return F.min_by(value, F.when(cond, F.col("_seq"))).alias(name)


# ---------------------------------------------------------------------------- vault_policy
def vault_policy(t: EventTables) -> DataFrame:
    """Each vault's fee ladder, fill limits and reserve floor: creation values, overridden
    independently by the vault's latest configuration event of each kind."""
    created = t.table(f"{FACTORY}__vault_created").select(
        "chain_id",
        F.col("vault"),
        "owner",
        "label",
        F.col("block_number").alias("created_at_block"),
        F.col("block_timestamp").alias("created_at_timestamp"),
        *_policy_fields(F.col("policy")),
        F.col("reserveFloorBps").alias("c_reserve_floor_bps"),
        F.col("maxFillBps").alias("c_max_fill_bps"),
        F.col("maxExposureBps").alias("c_max_exposure_bps"),
    )
    fee = t.table(f"{VAULT}__fee_policy_configured").select(
        "chain_id", "address", "_seq", F.col("policy").alias("p")
    )
    limits = t.table(f"{VAULT}__fill_limits_configured").select(
        "chain_id", "address", "_seq",
        F.struct(F.col("maxFillBps").alias("f"), F.col("maxExposureBps").alias("e")).alias("l"),
    )
    floor = t.table(f"{VAULT}__reserve_floor_configured").select(
        "chain_id", "address", "_seq", F.col("reserveFloorBps").alias("r")
    )
    latest = (
        union_all([fee, limits, floor])
        .groupBy("chain_id", "address")
        .agg(_latest(F.col("p"), "p"), _latest(F.col("l"), "l"), _latest(F.col("r"), "r"))
    )
    joined = created.join(
        latest.withColumnRenamed("address", "vault"), ["chain_id", "vault"], "left"
    )
    new_policy = dict(zip(POLICY_FIELDS, (c for c in _policy_fields(F.col("p")))))
    return joined.select(
        "chain_id", "vault", "owner", "label", "created_at_block", "created_at_timestamp",
        *[
            F.when(F.col("p").isNotNull(), new_policy[f]).otherwise(F.col(f)).alias(f)
            for f in POLICY_FIELDS
        ],
        F.coalesce(F.col("r"), F.col("c_reserve_floor_bps")).alias("reserve_floor_bps"),
        F.when(F.col("l").isNotNull(), F.col("l.f")).otherwise(F.col("c_max_fill_bps")).alias("max_fill_bps"),
        F.when(F.col("l").isNotNull(), F.col("l.e")).otherwise(F.col("c_max_exposure_bps")).alias("max_exposure_bps"),
    )


# ---------------------------------------------------------------------------- fills
def fills(t: EventTables) -> DataFrame:
    """One row per fast fill, with how the output reached the recipient."""
    ff = t.table(f"{VAULT}__fast_filled")
    swaps = t.table(f"{VAULT}__delivered_via_swap").select(
        "chain_id", "intentId", "_seq", F.lit("SWAP").alias("kind"), "tokenOut",
        F.col("amountOut_dec").alias("amt"),
    )
    falls = t.table(f"{VAULT}__swap_fell_back").select(
        "chain_id", "intentId", "_seq", F.lit("FALLBACK").alias("kind"), "tokenOut",
        F.col("usdcDelivered_dec").alias("amt"),
    )
    is_swap, is_fb = F.col("kind") == "SWAP", F.col("kind") == "FALLBACK"
    delivery = (
        swaps.unionByName(falls)
        .groupBy("chain_id", "intentId")
        .agg(
            F.max(is_swap.cast("int")).alias("has_swap"),
            F.max(is_fb.cast("int")).alias("has_fb"),
            _earliest(F.col("tokenOut"), "swap_token", is_swap),
            _earliest(F.col("tokenOut"), "fb_token", is_fb),
            _earliest(F.col("amt"), "swap_amt", is_swap),
            _earliest(F.col("amt"), "fb_amt", is_fb),
        )
    )
    joined = ff.join(delivery, ["chain_id", "intentId"], "left")
    return joined.select(
        "chain_id",
        event_id().alias("id"),
        F.col("intentId").alias("intent_id"),
        F.col("address").alias("vault"),
        "recipient",
        "signer",
        F.col("inputAmount_dec").alias("input_amount"),
        F.col("outputAmount_dec").alias("output_amount"),
        F.col("feeAmount_dec").alias("fee_amount"),
        F.col("feeBps").alias("fee_bps"),
        F.when(F.col("has_fb") == 1, "SWAP_FALLBACK").when(F.col("has_swap") == 1, "SWAP")
        .otherwise("USDC").alias("delivered_via"),
        F.coalesce("swap_token", "fb_token").alias("token_out"),
        F.coalesce("swap_amt", "fb_amt").alias("amount_out"),
        "block_number",
        F.col("block_timestamp").alias("timestamp"),
        "tx_hash",
        "log_index",
    )


# ---------------------------------------------------------------------------- settlements
_OUTCOMES = (
    # (event, outcome, counterparty parameter, held_for_vault parameter)
    ("LpReimbursed", "LP_REIMBURSED", "vault", "vault"),
    ("RecipientPaidByFallback", "RECIPIENT_FALLBACK", "recipient", None),
    ("HeldForVault", "HELD_FOR_VAULT", "vault", "vault"),
)


def settlements(t: EventTables) -> DataFrame:
    """Settlement outcomes of both receivers, with whether and how a proof backed them."""
    rows = []
    for event, outcome, counterparty, held in _OUTCOMES:
        for _, df in t.tables_of(RECEIVER_ABI, event):
            rows.append(
                df.select(
                    "chain_id", "tx_hash", "log_index", "intentId", "block_number", "block_timestamp",
                    "address", "_seq", F.lit(outcome).alias("outcome"),
                    F.col(counterparty).alias("counterparty"),
                    (F.col(held) if held else F.lit(None).cast("string")).alias("held_for_vault"),
                    F.col("amount_dec").alias("amount"),
                )
            )
    proofs = union_all(
        [df.select("chain_id", "intentId", "_seq", "cctpNonce") for _, df in t.tables_of(RECEIVER_ABI, "SettledWithProof")]
    )
    proof = proofs.groupBy("chain_id", "intentId").agg(
        F.lit(True).alias("via_proof"), F.min_by("cctpNonce", "_seq").alias("cctp_nonce")
    )
    joined = union_all(rows).join(proof, ["chain_id", "intentId"], "left")
    return joined.select(
        "chain_id",
        event_id().alias("id"),
        F.col("intentId").alias("intent_id"),
        "outcome",
        "counterparty",
        "held_for_vault",
        "amount",
        F.coalesce("via_proof", F.lit(False)).alias("via_proof"),
        "cctp_nonce",
        "block_number",
        F.col("block_timestamp").alias("timestamp"),
        "tx_hash",
        F.col("address").alias("receiver"),
        "log_index",
    )


# ---------------------------------------------------------------------------- vault flows
def movements(t: EventTables) -> DataFrame:
    """The four balance-moving events of vaults as signed (d_liquid, d_exposure) deltas."""
    zero = F.lit(0).cast(NUM_TYPE)
    cols = ["chain_id", "address", "block_number", "log_index", "_seq", "block_timestamp", "tx_hash"]
    dep = t.table(f"{VAULT}__deposit").select(
        *cols, F.lit("DEPOSIT").alias("kind"), F.col("assets_dec").alias("d_liquid"),
        zero.alias("d_exposure"), F.lit(None).cast("string").alias("intent_id"),
    )
    wd = t.table(f"{VAULT}__withdraw").select(
        *cols, F.lit("WITHDRAW").alias("kind"), negated(F.col("assets_dec")).alias("d_liquid"),
        zero.alias("d_exposure"), F.lit(None).cast("string").alias("intent_id"),
    )
    fill = t.table(f"{VAULT}__fast_filled").select(
        *cols, F.lit("FILL").alias("kind"), negated(F.col("outputAmount_dec")).alias("d_liquid"),
        F.col("outputAmount_dec").alias("d_exposure"), F.col("intentId").alias("intent_id"),
    )
    reimb = t.table(f"{VAULT}__reimbursement_recorded").select(
        *cols, F.lit("REIMBURSEMENT").alias("kind"), F.col("amountReceived_dec").alias("d_liquid"),
        negated(F.col("exposureCleared_dec")).alias("d_exposure"), F.col("intentId").alias("intent_id"),
    )
    return union_all([dep, wd, fill, reimb]).withColumnRenamed("address", "vault")


def vault_flows(t: EventTables, policy: DataFrame | None = None) -> DataFrame:
    """Per vault: balances, fees, fill count and pause state folded from its events."""
    policy = policy if policy is not None else vault_policy(t)
    base = ["chain_id", "address", "_seq", "block_number", "block_timestamp"]
    dep = t.table(f"{VAULT}__deposit").select(*base, F.col("assets_dec").alias("dep"))
    wd = t.table(f"{VAULT}__withdraw").select(*base, F.col("assets_dec").alias("wd"))
    ff = t.table(f"{VAULT}__fast_filled").select(
        *base, F.col("outputAmount_dec").alias("adv"), F.lit(1).alias("fill")
    )
    rr = t.table(f"{VAULT}__reimbursement_recorded").select(
        *base, F.col("amountReceived_dec").alias("recv"), F.col("exposureCleared_dec").alias("clr")
    )
    fa = t.table(f"{VAULT}__fees_accrued").select(
        *base, F.col("toProtocol_dec").alias("to_protocol"),
        plus(F.col("toProtocol_dec"), F.col("toLps_dec")).alias("fee_total"),
    )
    ps = t.table(f"{VAULT}__paused_set").select(*base, F.col("paused").alias("paused_text"))
    agg = (
        union_all([dep, wd, ff, rr, fa, ps])
        .groupBy("chain_id", "address")
        .agg(
            sum0(F.col("dep")).alias("total_deposited"),
            sum0(F.col("wd")).alias("total_withdrawn"),
            sum0(F.col("adv")).alias("advanced"),
            F.count("fill").alias("fill_count"),
            sum0(F.col("recv")).alias("received"),
            sum0(F.col("clr")).alias("cleared"),
            sum0(F.col("to_protocol")).alias("accrued_protocol_fees"),
            sum0(F.col("fee_total")).alias("total_fees_earned"),
            _latest(F.col("paused_text"), "paused_text"),
            F.max("block_number").alias("last_block"),
            F.max("block_timestamp").alias("last_timestamp"),
        )
        .withColumnRenamed("address", "vault")
    )
    joined = policy.select("chain_id", "vault", "created_at_block", "created_at_timestamp").join(
        agg, ["chain_id", "vault"], "left"
    )

    def z(c: str) -> Column:
        """0 for a vault without events; a sum past 38 digits stays NULL."""
        return F.when(F.col("last_block").isNull(), F.lit(0)).otherwise(F.col(c)).cast(NUM_TYPE)

    return joined.select(
        "chain_id",
        "vault",
        plus(minus(z("total_deposited"), z("total_withdrawn"), z("advanced")), z("received")).alias("liquid_balance"),
        minus(z("advanced"), z("cleared")).alias("outstanding_exposure"),
        z("accrued_protocol_fees").alias("accrued_protocol_fees"),
        z("total_fees_earned").alias("total_fees_earned"),
        z("total_deposited").alias("total_deposited"),
        z("total_withdrawn").alias("total_withdrawn"),
        F.coalesce("fill_count", F.lit(0)).cast("bigint").alias("fill_count"),
        text_flag(F.col("paused_text")).alias("paused"),
        F.coalesce("last_block", "created_at_block").alias("updated_at_block"),
        F.coalesce("last_timestamp", "created_at_timestamp").alias("updated_at_timestamp"),
    )


def with_fee(df: DataFrame, liquid: str, exposure: str, fee: str) -> DataFrame:
    """`df` with `utilisation_bps`, `tier` and the `fee` its policy columns ask at these balances.

    One step builds on the other as a column, so the exact arithmetic is planned and run once.
    """
    li, ex = F.col(liquid), F.col(exposure)
    thresholds = [F.col(f"policy_{t}ThresholdBps") for t in ("mid", "high", "critical")]
    fees = [F.col(f"policy_{t}FeeBps") for t in ("base", "mid", "high", "critical")]
    return (
        df.withColumn("_floor", utilisation_floor(li, ex))
        .withColumns({"utilisation_bps": rounded_utilisation(li, ex, F.col("_floor")), "tier": tier_at(F.col("_floor"), *thresholds)})
        .withColumn(fee, fee_for_tier(F.col("tier"), *fees)).drop("_floor")
    )


VAULT_COLUMNS = (
    "chain_id", "id", "owner", "label", "created_at_block", "created_at_timestamp", *POLICY_FIELDS,
    *LIMIT_FIELDS, "liquid_balance", "outstanding_exposure", "accrued_protocol_fees", "utilisation_bps",
    "current_fee_bps", "fill_count", "total_fees_earned", "total_deposited", "total_withdrawn", "paused",
    "updated_at_block", "updated_at_timestamp",
)


def vaults(t: EventTables, policy: DataFrame | None = None, flows: DataFrame | None = None) -> DataFrame:
    """Each vault's policy, balances, utilisation and the fee its ladder implies now."""
    policy = policy if policy is not None else vault_policy(t)
    flows = flows if flows is not None else vault_flows(t, policy)
    joined = policy.join(flows, ["chain_id", "vault"])
    priced = with_fee(joined, "liquid_balance", "outstanding_exposure", "current_fee_bps")
    return priced.withColumnRenamed("vault", "id").select(*VAULT_COLUMNS)


def first_vault(vaults_df: DataFrame) -> DataFrame:
    """Per chain, the vault created first (ties by id): one aggregate, no sort of the vaults."""
    cols = [c for c in vaults_df.columns if c != "chain_id"]
    first = F.min_by(F.struct(*cols), F.struct("created_at_block", "id"))
    return vaults_df.groupBy("chain_id").agg(first.alias("_v")).select("chain_id", *[F.col(f"_v.{c}") for c in cols])


# ---------------------------------------------------------------------------- snapshots
def running_balances(moves: DataFrame, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """Cumulative liquid and exposure per vault in chain order, NULL while all deltas are NULL."""
    run = running(moves, ["chain_id", "vault"], sums=("d_liquid", "d_exposure"), bucket_blocks=bucket_blocks)
    return run.withColumnsRenamed({"d_liquid_sum": "liquid_balance", "d_exposure_sum": "outstanding_exposure"})


def vault_movements(t: EventTables, policy: DataFrame) -> DataFrame:
    """Movements of vaults known to the policy view."""
    known = policy.select("chain_id", "vault").distinct()
    return movements(t).join(known, ["chain_id", "vault"], "left_semi")


def snapshots(t: EventTables, policy: DataFrame | None = None) -> DataFrame:
    """Every movement with running balances, utilisation, fee and tier under the current policy."""
    policy = policy if policy is not None else vault_policy(t)
    run = running_balances(vault_movements(t, policy))
    priced = run.join(policy.drop("owner", "label"), ["chain_id", "vault"])
    return with_fee(priced, "liquid_balance", "outstanding_exposure", "fee_bps")


def fee_snapshots(t: EventTables, policy: DataFrame | None = None) -> DataFrame:
    """Running balances, utilisation and fee of each vault after every movement."""
    return snapshots(t, policy).select(
        "chain_id", "vault", "liquid_balance", "outstanding_exposure", "utilisation_bps", "fee_bps",
        "block_number", F.col("block_timestamp").alias("timestamp"),
    )


# ---------------------------------------------------------------------------- intents
INTENT_COLUMNS = (
    "chain_id", "id", "sender", "recipient", "intent_version", "input_token", "amount", "token_out",
    "target_min_out", "source_chain_id", "destination_chain_id", "max_fee_bps", "deadline", "nonce",
    "settlement_ref", "fast_status", "canonical_status", "created_at_block", "created_at_timestamp",
    "created_tx_hash", "fill", "fill_vault", "settlement", "settlement_outcome",
)


def first_by_intent(df: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Earliest row per (chain_id, key) by position; one row per key, no fan-out."""
    packed = F.struct(*[F.col(src).alias(dst) for dst, src in fields.items()])
    return df.groupBy("chain_id", key).agg(
        F.min_by(packed, F.col("block_number") * 1_000_000 + F.col("log_index")).alias("_first")
    ).select("chain_id", key, *[F.col(f"_first.{dst}").alias(dst) for dst in fields])


def intents(t: EventTables, fills_df: DataFrame | None = None, settlements_df: DataFrame | None = None) -> DataFrame:
    """Each intent created on a chain, with its local fill and settlement status."""
    fills_df = fills_df if fills_df is not None else fills(t)
    settlements_df = settlements_df if settlements_df is not None else settlements(t)
    ic = t.table(f"{ROUTER}__intent_created")
    f1 = first_by_intent(fills_df, "intent_id", {"fill": "id", "fill_vault": "vault"})
    s1 = first_by_intent(settlements_df, "intent_id", {"settlement": "id", "settlement_outcome": "outcome"})
    j = (
        ic.withColumnRenamed("intentId", "intent_id")
        .join(f1, ["chain_id", "intent_id"], "left")
        .join(s1, ["chain_id", "intent_id"], "left")
    )
    return j.select(
        "chain_id",
        F.col("intent_id").alias("id"),
        "sender",
        "recipient",
        F.col("intentVersion").alias("intent_version"),
        F.col("inputToken").alias("input_token"),
        F.col("amount_dec").alias("amount"),
        F.col("tokenOut").alias("token_out"),
        F.col("targetMinOut_dec").alias("target_min_out"),
        F.col("sourceChainId_dec").alias("source_chain_id"),
        F.col("destinationChainId_dec").alias("destination_chain_id"),
        F.col("maxFeeBps").alias("max_fee_bps"),
        "deadline",
        "nonce",
        F.col("settlementRef").alias("settlement_ref"),
        F.when(F.col("fill").isNotNull(), "FAST_FILLED").otherwise("PENDING").alias("fast_status"),
        F.when(F.col("settlement").isNotNull(), "SETTLED").otherwise("PENDING").alias("canonical_status"),
        F.col("block_number").alias("created_at_block"),
        F.col("block_timestamp").alias("created_at_timestamp"),
        F.col("tx_hash").alias("created_tx_hash"),
        "fill",
        "fill_vault",
        "settlement",
        "settlement_outcome",
    )


def pending_intents(intents_df: DataFrame) -> DataFrame:
    """Intents with no fill on their own chain, oldest first."""
    return unfilled(intents_df).orderBy("created_at_timestamp", "id", "chain_id")


def unfilled(intents_df: DataFrame) -> DataFrame:
    """The same intents in no order, for callers that rank or page them."""
    return intents_df.where(F.col("fast_status") == "PENDING")


# ---------------------------------------------------------------------------- protocol state
PROTOCOL_ID = "protocol"


def protocol_state(
    t: EventTables,
    spark,
    protocol_id: str = PROTOCOL_ID,
    fills_df: DataFrame | None = None,
    settlements_df: DataFrame | None = None,
) -> DataFrame:
    """One row of protocol-wide totals per chain, present even with no events."""
    fills_df = fills_df if fills_df is not None else fills(t)
    settlements_df = settlements_df if settlements_df is not None else settlements(t)
    c = ["chain_id", "block_number", "block_timestamp"]
    ic = t.table(f"{ROUTER}__intent_created").select(
        *c, F.lit(1).alias("intent"), (F.col("tokenOut") != ZERO_ADDRESS).cast("int").alias("trade")
    )
    ff = t.table(f"{VAULT}__fast_filled").select(
        *c, F.col("outputAmount_dec").alias("out"), F.col("block_timestamp").alias("fill_ts")
    )
    fl = fills_df.select("chain_id", F.lit(1).alias("fill_row"))
    st = settlements_df.select(
        "chain_id", "block_number", F.col("timestamp").alias("block_timestamp"), F.lit(1).alias("settle_row")
    )
    fb = t.table(f"{VAULT}__swap_fell_back").select("chain_id", F.lit(1).alias("fallback"))
    vc = t.table(f"{FACTORY}__vault_created").select(*c, F.lit(1).alias("vault"))
    rr = t.table(f"{VAULT}__reimbursement_recorded").select(*c, F.col("exposureCleared_dec").alias("clr"))
    fa = t.table(f"{VAULT}__fees_accrued").select(
        *c, plus(F.col("toProtocol_dec"), F.col("toLps_dec")).alias("fee_total")
    )
    # `_stamp` marks the rows that move updated_at: all but fills rows and fallbacks.
    parts = [
        ic.withColumn("_stamp", F.lit(1)), ff.withColumn("_stamp", F.lit(1)), fl, st.withColumn("_stamp", F.lit(1)),
        fb, vc.withColumn("_stamp", F.lit(1)), rr.withColumn("_stamp", F.lit(1)), fa.withColumn("_stamp", F.lit(1)),
    ]
    agg = union_all(parts).groupBy("chain_id").agg(
        F.count("intent").alias("intents_created"),
        F.coalesce(F.sum("trade"), F.lit(0)).alias("trade_intents_created"),
        F.count("fill_row").alias("intents_filled"),
        F.count("settle_row").alias("intents_settled"),
        F.count("fallback").alias("intents_fallen_back"),
        F.count("vault").alias("vault_count"),
        minus(sum0(F.col("out")), sum0(F.col("clr"))).alias("pending_settlement_value"),
        F.min("fill_ts").alias("first_fill_ts"),
        sum0(F.col("fee_total")).alias("total_fees_earned"),
        F.max(F.when(F.col("_stamp").isNotNull(), F.col("block_number"))).alias("updated_at_block"),
        F.max(F.when(F.col("_stamp").isNotNull(), F.col("block_timestamp"))).alias("updated_at_timestamp"),
    )
    j = t.chains(spark).join(agg, "chain_id", "left")

    def z(c: str) -> Column:
        """0 for a chain without events; a sum past 38 digits stays NULL."""
        return F.when(F.col("intents_created").isNull(), F.lit(0)).otherwise(F.col(c)).cast(NUM_TYPE)

    pending = z("pending_settlement_value")
    return j.select(
        "chain_id",
        F.lit(protocol_id).alias("id"),
        *[
            F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
            for k in ("intents_created", "trade_intents_created", "intents_filled", "intents_settled",
                      "intents_fallen_back", "vault_count")
        ],
        pending.alias("pending_settlement_value"),
        F.when(pending > 0, F.coalesce(F.col("first_fill_ts"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("oldest_unsettled_timestamp"),
        z("total_fees_earned").alias("total_fees_earned"),
        "updated_at_block",
        "updated_at_timestamp",
    )
