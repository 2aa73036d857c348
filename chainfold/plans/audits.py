"""Audits: ledger invariants, parity with an outside copy, overflow and routing checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.functions.columns import NUM_TYPE, sum0
from chainfold.plans.views import ROUTER, first_by_intent
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.store import EventTables
from chainfold.sources.values import small_table

INVARIANT_RULES = (
    "LAST_SNAPSHOT", "EXPOSURE_TOTAL", "FILL_COUNT_TOTAL", "INTENT_PARTITION", "UNIQUE_POSITION", "SINGLE_CREATION",
)


def check_invariants(
    spark: SparkSession,
    chains: DataFrame,
    events: DataFrame,
    vaults_df: DataFrame,
    flows: DataFrame,
    snapshots_df: DataFrame,
    protocol: DataFrame,
    intents_df: DataFrame,
    created: DataFrame,
) -> DataFrame:
    """Violations of the ledger's invariants per chain and rule (0 when none)."""
    last = snapshots_df.groupBy("chain_id", "vault").agg(
        F.max_by(F.struct("liquid_balance", "outstanding_exposure"), "_seq").alias("s")
    )
    last_bad = (
        last.join(flows, ["chain_id", "vault"])
        .where(
            ~F.col("s.liquid_balance").eqNullSafe(F.col("liquid_balance"))
            | ~F.col("s.outstanding_exposure").eqNullSafe(F.col("outstanding_exposure"))
        )
        .groupBy("chain_id").agg(F.count(F.lit(1)).alias("v"))
        .withColumn("rule", F.lit("LAST_SNAPSHOT"))
    )
    totals = vaults_df.groupBy("chain_id").agg(
        sum0(F.col("outstanding_exposure")).alias("exp"), F.sum("fill_count").alias("fc")
    )
    proto = protocol.join(totals, "chain_id", "left")
    exposure_bad = proto.select(
        "chain_id", F.lit("EXPOSURE_TOTAL").alias("rule"),
        F.when(~F.when(F.col("fc").isNull(), F.lit(0)).otherwise(F.col("exp")).cast(NUM_TYPE).eqNullSafe(F.col("pending_settlement_value")), 1)
        .otherwise(0).alias("v"),
    )
    fill_bad = proto.select(
        "chain_id", F.lit("FILL_COUNT_TOTAL").alias("rule"),
        F.when(F.coalesce(F.col("fc"), F.lit(0)) != F.col("intents_filled"), 1).otherwise(0).alias("v"),
    )
    parts = intents_df.groupBy("chain_id").agg(
        F.count(F.when(F.col("fast_status").isin("PENDING", "FAST_FILLED"), 1)).alias("n")
    )
    partition_bad = protocol.join(parts, "chain_id", "left").select(
        "chain_id", F.lit("INTENT_PARTITION").alias("rule"),
        F.when(F.coalesce(F.col("n"), F.lit(0)) != F.col("intents_created"), 1).otherwise(0).alias("v"),
    )
    dup_pos = (
        events.groupBy("chain_id", "block_number", "log_index").count().where("count > 1")
        .groupBy("chain_id").agg(F.count(F.lit(1)).alias("v")).withColumn("rule", F.lit("UNIQUE_POSITION"))
    )
    dup_vault = (
        created.groupBy("chain_id", "vault").count().where("count > 1")
        .groupBy("chain_id").agg(F.count(F.lit(1)).alias("v")).withColumn("rule", F.lit("SINGLE_CREATION"))
    )
    found = reduce(
        DataFrame.unionByName,
        [last_bad, exposure_bad, fill_bad, partition_bad, dup_pos, dup_vault],
    )
    # one row per (manifest chain, rule): configuration only
    chain_ids = [r.chain_id for r in chains.collect()]
    spine = F.broadcast(small_table(
        spark, [(c, rule) for c in chain_ids for rule in INVARIANT_RULES], "chain_id bigint, rule string"
    ))
    return spine.join(found, ["chain_id", "rule"], "left").select(
        "chain_id", "rule", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")
    )


def check_parity(actual: DataFrame, expected: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose columns differ between two copies of an entity, one row per differing column.

    `side` is BOTH when the key exists in both copies, ACTUAL_ONLY or
    EXPECTED_ONLY otherwise. Values are compared null-safely and shown as text.
    """
    cols = [c for c in actual.columns if c not in key and c in expected.columns]
    a = actual.select(*key, F.lit(True).alias("_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    e = expected.select(*key, F.lit(True).alias("_e"), *[F.col(c).alias(f"e_{c}") for c in cols])
    j = a.join(e, key, "full_outer")
    side = F.when(F.col("_a").isNull(), "EXPECTED_ONLY").when(F.col("_e").isNull(), "ACTUAL_ONLY").otherwise("BOTH")
    diffs = F.array(
        *[
            F.when(
                ~F.col(f"a_{c}").eqNullSafe(F.col(f"e_{c}")),
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"a_{c}").cast("string").alias("actual"),
                    F.col(f"e_{c}").cast("string").alias("expected"),
                ),
            )
            for c in cols
        ]
    )
    return (
        j.select(*key, side.alias("side"), F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("d"))
        .select(*key, "side", "d.column", "d.actual", "d.expected")
    )


def parity_with_copy(ours: DataFrame, copy: DataFrame, key: list[str], slices: int = 4096) -> DataFrame:
    """`check_parity` of an entity and a copy kept elsewhere, joining only the parts that differ.

    Both sides are dealt into `slices` by a hash of the key, and each slice is reduced to one
    digest, so two equal copies cost a scan each. Only rows of slices with different digests are
    shuffled and compared. The copy's columns are converted to our types; `copies` is the number
    of equal rows, for tables that hold some twice.
    """
    columns = [c for c in ours.columns if c in copy.columns]
    copy = copy.select(*(F.col(c).try_cast(ours.schema[c].dataType).alias(c) for c in columns))
    sides = [df.select(*columns, F.pmod(F.xxhash64(*key), F.lit(slices)).alias("_slice")) for df in (ours, copy)]
    # hashing passes over nulls, so where they stand is hashed as well
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")
    digests = [df.groupBy("_slice").agg(F.sum(row).alias(f"digest{i}"), F.count("*").alias(f"rows{i}")) for i, df in enumerate(sides)]
    differ = ~(F.col("digest0").eqNullSafe(F.col("digest1")) & F.col("rows0").eqNullSafe(F.col("rows1")))
    # written once: a row for each slice at most
    suspects = F.broadcast(digests[0].join(digests[1], "_slice", "full_outer").where(differ).select("_slice").checkpoint())
    rows = [df.join(suspects, "_slice", "left_semi").groupBy(*columns).agg(F.count("*").alias("copies")) for df in sides]
    return check_parity(*rows, key)


def amount_overflow_audit(spark: SparkSession, events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """uint256 values longer than 38 digits, counted per table and parameter."""
    wide = [
        (spec.name, name)
        for spec in catalogue.table_specs()
        for name, ty in zip(spec.names, spec.types)
        if ty == "uint256"
    ]
    wanted = F.broadcast(small_table(spark, wide, "table_name string, param string"))
    entries = events.select("chain_id", "table_name", F.explode("params").alias("param", "value"))
    return (
        entries.join(wanted, ["table_name", "param"])
        .where(F.length("value") > 38)
        .groupBy("chain_id", "table_name", "param")
        .agg(F.count(F.lit(1)).alias("overflows"), F.max(F.length("value")).cast("bigint").alias("max_digits"))
    )


def _intent_created(t: EventTables) -> DataFrame:
    return t.table(f"{ROUTER}__intent_created")


def fill_route_audit(t: EventTables, fills_df: DataFrame) -> DataFrame:
    """Fills whose intent is unknown on every chain, or addressed only to other chains."""
    ic = _intent_created(t).groupBy(F.col("intentId").alias("intent_id")).agg(
        F.collect_set("destinationChainId_dec").alias("dests")
    )
    j = fills_df.join(ic, "intent_id", "left")
    reason = F.when(F.col("dests").isNull(), "NO_INTENT").when(
        ~F.array_contains(F.col("dests"), F.col("chain_id").cast(NUM_TYPE)), "WRONG_CHAIN"
    )
    return j.select(
        "chain_id", F.col("id").alias("fill_id"), "intent_id", "vault", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def multi_filled_intents(fills_df: DataFrame) -> DataFrame:
    return (
        fills_df.groupBy("chain_id", "intent_id")
        .agg(
            F.count(F.lit(1)).alias("fill_count"),
            F.array_sort(F.collect_set("vault")).alias("vaults"),
            F.min_by("id", F.col("block_number") * 1_000_000 + F.col("log_index")).alias("first_fill"),
        )
        .where(F.col("fill_count") > 1)
    )


def settlement_vault_mismatch(settlements_df: DataFrame, fills_df: DataFrame) -> DataFrame:
    f1 = first_by_intent(fills_df, "intent_id", {"fill_vault": "vault"})
    s = settlements_df.where(F.col("held_for_vault").isNotNull())
    j = s.join(f1, ["chain_id", "intent_id"], "left")
    return j.where(F.col("fill_vault").isNull() | (F.col("fill_vault") != F.col("held_for_vault"))).select(
        "chain_id", F.col("id").alias("settlement_id"), "intent_id", "outcome", "held_for_vault", "fill_vault"
    )


def fee_ceilings(t: EventTables) -> DataFrame:
    """The highest fee that the first intent of each id allowed on the chain (`dest`) it was addressed to."""
    ic = _intent_created(t).where(F.col("destinationChainId_dec").isNotNull())
    first = F.min_by(F.struct("chain_id", "maxFeeBps"), F.struct("chain_id", "block_number", "log_index"))
    return ic.groupBy(F.col("intentId").alias("intent_id"), F.col("destinationChainId_dec").alias("dest")).agg(first.alias("i")).select(
        "intent_id", "dest", F.col("i.chain_id").alias("source_chain_id"), F.col("i.maxFeeBps").alias("max_fee_bps")
    )


def fill_fee_over_max(t: EventTables, fills_df: DataFrame) -> DataFrame:
    """Fills charging more than the intent allowed, against the intent addressed to the fill's chain."""
    addressed = fills_df.withColumn("dest", F.col("chain_id").cast(NUM_TYPE))
    return addressed.join(fee_ceilings(t), ["intent_id", "dest"]).where("fee_bps > max_fee_bps").select(
        "chain_id", F.col("id").alias("fill_id"), "intent_id", "source_chain_id", "fee_bps", "max_fee_bps", "vault"
    )


def expired_pending_intents(t: EventTables, blocks: DataFrame, fills_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Intents past their deadline with no fill and no settlement on any chain."""
    as_of = blocks.groupBy("chain_id").agg(F.max("block_timestamp").alias("as_of"))
    touched = fills_df.select("intent_id").unionByName(settlements_df.select("intent_id"))
    ic = _intent_created(t).join(as_of, "chain_id").where(F.col("deadline") < F.col("as_of").cast(NUM_TYPE))
    return ic.join(touched, ic["intentId"] == touched["intent_id"], "left_anti").select(
        "chain_id", F.col("intentId").alias("id"), "sender", F.col("amount_dec").alias("amount"), "deadline",
        F.col("block_timestamp").alias("created_at_timestamp"),
    )


def held_for_vault_open(settlements_df: DataFrame) -> DataFrame:
    """Funds held for a vault with no later reimbursement of the same intent to that vault."""
    held = settlements_df.where(F.col("outcome") == "HELD_FOR_VAULT")
    paid = settlements_df.where(F.col("outcome") == "LP_REIMBURSED").select(
        F.col("chain_id").alias("p_chain"), F.col("intent_id").alias("p_intent"),
        F.col("held_for_vault").alias("p_vault"), F.col("block_number").alias("p_block"),
        F.col("log_index").alias("p_log"),
    )
    later = (F.col("p_block") > F.col("block_number")) | (
        (F.col("p_block") == F.col("block_number")) & (F.col("p_log") > F.col("log_index"))
    )
    cond = (
        (F.col("chain_id") == F.col("p_chain")) & (F.col("intent_id") == F.col("p_intent"))
        & (F.col("held_for_vault") == F.col("p_vault")) & later
    )
    open_ = held.join(paid, cond, "left_anti")
    return open_.groupBy("chain_id", F.col("held_for_vault").alias("vault")).agg(
        F.count(F.lit(1)).alias("open_holds"),
        sum0(F.col("amount")).alias("held_amount"),
        F.min("timestamp").alias("oldest_hold_timestamp"),
    )


__all__ = [
    "INVARIANT_RULES", "amount_overflow_audit", "check_invariants", "check_parity",
    "expired_pending_intents", "fill_fee_over_max", "fill_route_audit", "held_for_vault_open",
    "multi_filled_intents", "settlement_vault_mismatch",
]
