"""Time-series and state reports: daily activity, vault closes, tier durations, ledgers,
policy history, share positions, ownership and settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainfold.functions.columns import NUM_TYPE, minus, negated, plus, sum0, text_flag
from chainfold.plans.views import (
    FACTORY, LIMIT_FIELDS, POLICY_FIELDS, RECEIVER_ABI, ROUTER, VAULT, _policy_fields, union_all, vault_movements,
)
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.store import EventTables
from chainfold.sources.values import small_table

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


# ---------------------------------------------------------------------------- daily activity
def _daily_parts(t: EventTables, fills_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    ts = "block_timestamp"
    parts = [
        t.table(f"{ROUTER}__intent_created").select("chain_id", F.col(ts).alias("ts"), F.lit(1).alias("intent")),
        fills_df.select("chain_id", F.col("timestamp").alias("ts"), F.lit(1).alias("fill"),
                        F.col("output_amount").alias("vol")),
        settlements_df.select("chain_id", F.col("timestamp").alias("ts"), F.lit(1).alias("settle")),
        t.table(f"{VAULT}__fees_accrued").select(
            "chain_id", F.col(ts).alias("ts"), plus(F.col("toProtocol_dec"), F.col("toLps_dec")).alias("fee"),
            F.lit(1).alias("fee_event"),
        ),
        t.table(f"{VAULT}__deposit").select("chain_id", F.col(ts).alias("ts"), F.col("assets_dec").alias("dep"),
                                            F.lit(1).alias("dep_event")),
        t.table(f"{VAULT}__withdraw").select("chain_id", F.col(ts).alias("ts"), F.col("assets_dec").alias("wd"),
                                             F.lit(1).alias("wd_event")),
    ]
    return union_all(parts).withColumn("day", utc_day(F.col("ts")))


def daily_protocol_activity(t: EventTables, fills_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Per chain and UTC day of block time: intents, fills, settlements, volumes, fees, liquidity."""
    return _daily_parts(t, fills_df, settlements_df).groupBy("chain_id", "day").agg(
        F.count("intent").alias("intents"),
        F.count("fill").alias("fills"),
        F.count("settle").alias("settlements"),
        sum0(F.col("vol")).alias("fill_volume"),
        sum0(F.col("fee")).alias("fees"),
        sum0(F.col("dep")).alias("deposited"),
        sum0(F.col("wd")).alias("withdrawn"),
    )


def cumulative_protocol_daily(t: EventTables, fills_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Running totals at the end of each active day; pending value counts every fill and
    reimbursement up to that day, including days with no other activity."""
    daily = _daily_parts(t, fills_df, settlements_df).withColumn("active", F.lit(1))
    rr = t.table(f"{VAULT}__reimbursement_recorded").select(
        "chain_id", utc_day(F.col("block_timestamp")).alias("day"), F.col("exposureCleared_dec").alias("clr")
    )
    ff = t.table(f"{VAULT}__fast_filled").select(
        "chain_id", utc_day(F.col("block_timestamp")).alias("day"), F.col("outputAmount_dec").alias("out")
    )
    per_day = union_all([daily, rr, ff]).groupBy("chain_id", "day").agg(
        F.max("active").alias("active"),
        F.count("intent").alias("intents"),
        F.count("fill").alias("fills"),
        sum0(F.col("vol")).alias("fill_volume"),
        sum0(F.col("fee")).alias("fees"),
        sum0(F.col("out")).alias("out"),
        sum0(F.col("clr")).alias("clr"),
    )
    w = Window.partitionBy("chain_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def run(c: str) -> Column:
        """A running total, NULL from where it or a day's sum is past 38 digits."""
        return F.when(~F.max(F.col(c).isNull()).over(w), F.try_sum(c).over(w))

    return per_day.select(
        "chain_id", "day", "active",
        run("intents").cast("bigint").alias("intents_to_date"),
        run("fills").cast("bigint").alias("fills_to_date"),
        run("fill_volume").cast(NUM_TYPE).alias("fill_volume_to_date"),
        run("fees").cast(NUM_TYPE).alias("fees_to_date"),
        minus(run("out"), run("clr")).alias("pending_value_to_date"),
    ).where(F.col("active") == 1).drop("active")


def approx_distinct_senders_daily(t: EventTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct intent senders per chain and day, with exact intent counts."""
    ic = t.table(f"{ROUTER}__intent_created")
    return ic.groupBy("chain_id", utc_day(F.col("block_timestamp")).alias("day")).agg(
        F.approx_count_distinct(F.lower("sender"), rsd).cast("double").alias("senders_estimate"),
        F.count(F.lit(1)).alias("intents"),
    )


# ---------------------------------------------------------------------------- vault time series
def vault_daily_close(snaps: DataFrame) -> DataFrame:
    """Each vault's state at its last movement of each UTC day."""
    day = utc_day(F.col("block_timestamp"))
    close = F.struct("liquid_balance", "outstanding_exposure", "utilisation_bps", "fee_bps")
    return snaps.groupBy("chain_id", "vault", day.alias("day")).agg(
        F.max_by(close, "_seq").alias("c"), F.count(F.lit(1)).alias("movements")
    ).select(
        "chain_id", "vault", "day", "c.liquid_balance", "c.outstanding_exposure", "c.utilisation_bps", "c.fee_bps",
        "movements",
    )


def next_in_order(df: DataFrame, keys: list[str], value: str, bucket_blocks: int, out: str) -> DataFrame:
    """`value` of the next row per key in chain order, without one task per key.

    Rows are cut into block buckets: the next row inside a bucket comes from a
    bucket-local window, and the last row of a bucket takes the first value of the
    key's next non-empty bucket, found over the (few) bucket summaries.
    """
    b = df.withColumn("_bucket", F.floor(F.col("block_number") / bucket_blocks))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_seq")
    local = b.withColumn("_next", F.lead(value).over(w))
    # derived from `local` so the rows are shuffled once for both
    firsts = local.groupBy(*keys, "_bucket").agg(F.min_by(value, "_seq").alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    following = firsts.withColumn("_after", F.lead("_first").over(wb)).drop("_first")
    j = local.join(following, [*keys, "_bucket"])
    return j.withColumn(out, F.coalesce(F.col("_next"), F.col("_after"))).drop("_bucket", "_next", "_after")


def fee_tier_durations(snaps: DataFrame, blocks: DataFrame, bucket_blocks: int = 10_000) -> DataFrame:
    """Seconds each vault spent in each fee tier, from one movement to the next, the last until AS_OF."""
    as_of = blocks.groupBy("chain_id").agg(F.max("block_timestamp").alias("as_of"))
    nxt = next_in_order(snaps, ["chain_id", "vault"], "block_timestamp", bucket_blocks, "next_ts")
    j = nxt.join(as_of, "chain_id", "left")
    span = F.coalesce(F.col("next_ts"), F.col("as_of")) - F.col("block_timestamp")
    return (
        j.groupBy("chain_id", "vault", "tier")
        .agg(F.sum(span).cast("bigint").alias("seconds"))
        .where(F.col("seconds") > 0)
    )


def vault_ledger(t: EventTables, policy: DataFrame) -> DataFrame:
    """The signed ledger of vault money movements, one line per event."""
    return vault_movements(t, policy).select(
        "chain_id", "block_number", "log_index", "vault", "kind", "d_liquid", "d_exposure", "intent_id", "tx_hash",
        F.col("block_timestamp").alias("timestamp"),
    )


def vault_policy_history(t: EventTables, policy: DataFrame) -> DataFrame:
    """Every version of each vault's policy and limits with the block range it was in force.

    A version starts at the creation and at every configuration event; each field
    group holds the latest value set so far, else the creation value, so the last
    version equals the current policy.
    """
    base = ["chain_id", "block_number", "log_index", "_seq"]
    created = t.table(f"{FACTORY}__vault_created").select(
        *base, F.col("vault").alias("vault"), F.lit(True).alias("is_creation")
    )
    fee = t.table(f"{VAULT}__fee_policy_configured").select(
        *base, F.col("address").alias("vault"), F.col("policy").alias("p")
    )
    lim = t.table(f"{VAULT}__fill_limits_configured").select(
        *base, F.col("address").alias("vault"),
        F.struct(F.col("maxFillBps").alias("f"), F.col("maxExposureBps").alias("e")).alias("l"),
    )
    flo = t.table(f"{VAULT}__reserve_floor_configured").select(
        *base, F.col("address").alias("vault"), F.col("reserveFloorBps").alias("r")
    )
    known = policy.select(
        "chain_id", "vault", *POLICY_FIELDS,
        *[F.col(c).alias(f"c_{c}") for c in LIMIT_FIELDS],
    )
    # creation values per vault (the policy view already folded overrides, so read creation directly)
    creation_vals = t.table(f"{FACTORY}__vault_created").groupBy("chain_id", "vault").agg(
        F.min_by(F.struct(
            F.col("policy").alias("cp"), F.col("reserveFloorBps").alias("cr"),
            F.col("maxFillBps").alias("cf"), F.col("maxExposureBps").alias("ce"),
        ), "_seq").alias("cv")
    )
    rows = union_all([created, fee, lim, flo]).join(known.select("chain_id", "vault"), ["chain_id", "vault"], "left_semi")
    w = Window.partitionBy("chain_id", "vault").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "chain_id", "vault", "block_number", "log_index", "_seq",
        F.last("p", ignorenulls=True).over(w).alias("p"),
        F.last("l", ignorenulls=True).over(w).alias("l"),
        F.last("r", ignorenulls=True).over(w).alias("r"),
    ).join(creation_vals, ["chain_id", "vault"], "left")
    wv = Window.partitionBy("chain_id", "vault").orderBy("_seq")
    policy_json = F.coalesce(F.col("p"), F.col("cv.cp"))
    return rows.select(
        "chain_id", "vault",
        F.row_number().over(wv).cast("bigint").alias("version"),
        F.col("block_number").alias("valid_from_block"),
        F.col("log_index").alias("valid_from_log_index"),
        F.lead("block_number").over(wv).alias("valid_to_block"),
        *_policy_fields(policy_json),
        F.coalesce(F.col("r"), F.col("cv.cr")).alias("reserve_floor_bps"),
        F.when(F.col("l").isNotNull(), F.col("l.f")).otherwise(F.col("cv.cf")).alias("max_fill_bps"),
        F.when(F.col("l").isNotNull(), F.col("l.e")).otherwise(F.col("cv.ce")).alias("max_exposure_bps"),
    )


def lp_share_balances(t: EventTables, policy: DataFrame) -> DataFrame:
    """Share positions per vault and holder: deposits credit the receiver, withdrawals debit the owner."""
    dep = t.table(f"{VAULT}__deposit").select(
        "chain_id", F.col("address").alias("vault"), F.col("receiver").alias("holder"),
        F.col("shares_dec").alias("d_shares"), F.col("assets_dec").alias("a_in"),
        F.lit(None).cast(NUM_TYPE).alias("a_out"), "block_number",
    )
    wd = t.table(f"{VAULT}__withdraw").select(
        "chain_id", F.col("address").alias("vault"), F.col("shareOwner").alias("holder"),
        negated(F.col("shares_dec")).alias("d_shares"), F.lit(None).cast(NUM_TYPE).alias("a_in"),
        F.col("assets_dec").alias("a_out"), "block_number",
    )
    known = policy.select("chain_id", "vault")
    return (
        dep.unionByName(wd)
        .join(known, ["chain_id", "vault"], "left_semi")
        .groupBy("chain_id", "vault", "holder")
        .agg(
            sum0(F.col("d_shares")).alias("shares"),
            sum0(F.col("a_in")).alias("assets_in"),
            sum0(F.col("a_out")).alias("assets_out"),
            F.max("block_number").alias("last_block"),
        )
    )


# ---------------------------------------------------------------------------- ownership and settings
_INIT_EVENTS = {"intent_router": "RouterInitialized", "vault_factory": "FactoryInitialized",
                "settlement_receiver": "ReceiverInitialized"}


def contract_owners(spark, t: EventTables, catalogue: Catalogue, policy: DataFrame) -> DataFrame:
    """Current owner of each fixed contract (router, factory, receivers) and of every vault."""
    fixed = small_table(
        spark, [(c, alias, addr) for c, alias, abi, addr, _ in catalogue.fixed if abi in _INIT_EVENTS],
        "chain_id bigint, alias string, address string",
    )
    vaults = policy.select("chain_id", F.lit(VAULT).alias("alias"), F.col("vault").alias("address")).distinct()
    spine = fixed.unionByName(vaults)
    claims = []
    for abi, event in _INIT_EVENTS.items():
        for _, df in t.tables_of(abi, event):
            claims.append(df.select("chain_id", "address", "_seq", "block_number", F.col("owner"), F.lit(0).alias("rank")))
    for abi in ("intent_router", "vault_factory"):
        for _, df in t.tables_of(abi, "OwnerTransferred"):
            claims.append(df.select("chain_id", "address", "_seq", "block_number", F.col("newOwner").alias("owner"),
                                    F.lit(1).alias("rank")))
    claims.append(
        t.table(f"{FACTORY}__vault_created").select(
            "chain_id", F.col("vault").alias("address"), "_seq", "block_number", "owner", F.lit(0).alias("rank")
        )
    )
    best = union_all(claims).groupBy("chain_id", "address").agg(
        F.max_by(F.struct("owner", "block_number"), F.struct("rank", "_seq")).alias("o")
    )
    return spine.join(best, ["chain_id", "address"], "left").select(
        "chain_id", "alias", "address", F.col("o.owner").alias("owner"),
        F.when(F.col("o.owner").isNotNull(), F.col("o.block_number")).alias("since_block"),
    )


def router_settings(t: EventTables, chains: DataFrame) -> DataFrame:
    """The intent router's current switches and limits per chain."""
    base = ["chain_id", "_seq"]
    paused = t.table(f"{ROUTER}__paused_set").select(*base, F.col("paused").alias("paused_t"))
    trade = t.table(f"{ROUTER}__trade_intents_allowed_set").select(*base, F.col("allowed").alias("trade_t"))
    limits = t.table(f"{ROUTER}__limits_configured").select(
        *base, F.struct(F.col("maxIntentAmount_dec").alias("a"), F.col("maxInFlightValue_dec").alias("f")).alias("lim")
    )

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_seq"))).alias(c)

    flags = union_all([paused, trade, limits]).groupBy("chain_id").agg(
        latest("paused_t"), latest("trade_t"), latest("lim")
    )
    dest = (
        t.table(f"{ROUTER}__destination_configured")
        .groupBy("chain_id", "chainId")
        .agg(F.max_by("receiver", "_seq").alias("receiver"))
        .groupBy("chain_id")
        .agg(F.array_sort(F.collect_list(F.concat("chainId", F.lit(":"), "receiver"))).alias("destinations"))
    )
    return chains.join(flags, "chain_id", "left").join(dest, "chain_id", "left").select(
        "chain_id",
        text_flag(F.col("paused_t")).alias("paused"),
        F.when(F.col("trade_t").isNotNull(), F.col("trade_t") == "true").alias("trade_intents_allowed"),
        F.col("lim.a").alias("max_intent_amount"),
        F.col("lim.f").alias("max_in_flight_value"),
        F.coalesce(F.col("destinations"), F.array().cast("array<string>")).alias("destinations"),
    )


def receiver_reporters(t: EventTables) -> DataFrame:
    rows = [
        df.select(F.lit(alias).alias("receiver_alias"), "chain_id", "address", "reporter", "allowed", "_seq", "block_number")
        for alias, df in t.tables_of(RECEIVER_ABI, "ReporterSet")
    ]
    return (
        union_all(rows)
        .groupBy("chain_id", "receiver_alias", F.col("address").alias("receiver"), "reporter")
        .agg(F.max_by(F.struct("allowed", "block_number"), "_seq").alias("l"))
        .select(
            "chain_id", "receiver_alias", "receiver", "reporter",
            (F.col("l.allowed") == "true").alias("allowed"), F.col("l.block_number").alias("since_block"),
        )
    )


def intent_timeline(events: DataFrame, intent: str) -> DataFrame:
    """Every decoded event naming one intent, on both chains, in chain order."""
    mine = events.where(F.col("params")["intentId"] == F.lit(intent.strip().lower()))
    w = Window.orderBy("block_timestamp", "chain_id", "block_number", "log_index")
    return mine.select(
        F.row_number().over(w).cast("bigint").alias("position"), "chain_id", "block_number", "log_index",
        F.col("block_timestamp").alias("timestamp"), "table_name", "address", "transaction_hash",
    )


def fee_tier_transitions(snaps: DataFrame, bucket_blocks: int = 10_000) -> DataFrame:
    """Movements at which a vault's fee tier changed, with the tiers before and after.

    Uses the bucketed next-row lookup, so a hot vault's history is not sorted in one task.
    """
    state = F.struct(
        F.col("tier").alias("tier"), F.col("block_number").alias("block_number"),
        F.col("log_index").alias("log_index"), F.col("block_timestamp").alias("timestamp"),
        F.col("utilisation_bps").alias("utilisation_bps"), F.col("fee_bps").alias("fee_bps"),
    )
    nxt = next_in_order(snaps.withColumn("_state", state), ["chain_id", "vault"], "_state", bucket_blocks, "_following")
    return nxt.where(F.col("_following").isNotNull() & (F.col("_following.tier") != F.col("tier"))).select(
        "chain_id", "vault",
        F.col("_following.block_number").alias("block_number"), F.col("_following.log_index").alias("log_index"),
        F.col("_following.timestamp").alias("timestamp"),
        F.col("tier").alias("from_tier"), F.col("_following.tier").alias("to_tier"),
        F.col("fee_bps").alias("from_fee_bps"), F.col("_following.fee_bps").alias("to_fee_bps"),
        F.col("_following.utilisation_bps").alias("utilisation_bps"),
    )


def vault_fees_daily(t: EventTables, policy: DataFrame) -> DataFrame:
    """Per vault and UTC day: fills, fill volume and fees accrued to the protocol and to LPs."""
    base = ["chain_id", F.col("address").alias("vault"), utc_day(F.col("block_timestamp")).alias("day")]
    fills = t.table(f"{VAULT}__fast_filled").select(*base, F.lit(1).alias("fill"), F.col("outputAmount_dec").alias("vol"))
    fees = t.table(f"{VAULT}__fees_accrued").select(
        *base, F.col("toProtocol_dec").alias("prot"), F.col("toLps_dec").alias("lps"), F.lit(1).alias("accrual")
    )
    known = policy.select("chain_id", "vault")
    return (
        fills.unionByName(fees, allowMissingColumns=True)
        .join(known, ["chain_id", "vault"], "left_semi")
        .groupBy("chain_id", "vault", "day")
        .agg(
            F.count("fill").alias("fills"), sum0(F.col("vol")).alias("fill_volume"),
            F.count("accrual").alias("accruals"), sum0(F.col("prot")).alias("protocol_fees"),
            sum0(F.col("lps")).alias("lp_fees"),
        )
    )
