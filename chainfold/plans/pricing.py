"""What fills cost against what was due, and who could fill what is still open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainfold.functions.columns import (
    event_id,
    fee_for_tier,
    minus,
    negated,
    plus,
    seq,
    share_of,
    sum0,
    text_flag,
    tier_at,
    utilisation_floor,
)
from chainfold.operators.chain_order import running
from chainfold.plans.audits import fee_ceilings
from chainfold.plans.reports import vault_policy_history
from chainfold.plans.views import LIMIT_FIELDS, POLICY_FIELDS, VAULT, union_all, vault_movements, vault_policy, with_fee
from chainfold.sources.store import EventTables

#: Bits of a fee in basis points (uint16 in the contracts).
FEE_BITS = 16
BALANCES = ("liquid_balance", "outstanding_exposure")


def fills_with_state(t: EventTables, policy: DataFrame | None = None) -> DataFrame:
    """Every fill with its vault's balances, policy, limits and last pause switch just before it.

    Fills, other movements, switches and policy versions are one history per vault, in which
    all of these run along. The first policy also covers what happened before it.
    """
    policy = policy if policy is not None else vault_policy(t)
    versions = vault_policy_history(t, policy)
    first = F.col("version") == 1
    changes = versions.select(
        "chain_id", "vault", F.when(first, 0).otherwise(F.col("valid_from_block")).alias("block_number"),
        F.when(first, -1).otherwise(seq("valid_from_block", "valid_from_log_index")).alias("_seq"),
        F.struct(*POLICY_FIELDS, *LIMIT_FIELDS).alias("policy"),
    )
    base = ["chain_id", F.col("address").alias("vault"), "block_number", "_seq"]
    fills = t.table(f"{VAULT}__fast_filled").select(
        *base, event_id().alias("fill_id"), F.col("intentId").alias("intent_id"), F.col("block_timestamp").alias("timestamp"),
        F.col("inputAmount_dec").alias("input_amount"), F.col("outputAmount_dec").alias("output_amount"),
        F.col("feeAmount_dec").alias("fee_amount"), F.col("feeBps").alias("fee_bps"),
        negated(F.col("outputAmount_dec")).alias("liquid_balance"), F.col("outputAmount_dec").alias("outstanding_exposure"),
    )
    others = vault_movements(t, policy).where("kind != 'FILL'").select(
        "chain_id", "vault", "block_number", "_seq", F.col("d_liquid").alias("liquid_balance"),
        F.col("d_exposure").alias("outstanding_exposure"),
    )
    switches = t.table(f"{VAULT}__paused_set").select(*base, "paused")
    history = union_all([fills, others, switches, changes])
    before = running(history, ["chain_id", "vault"], sums=BALANCES, latest=("policy", "paused"), before=True, start=0)
    return before.where("fill_id is not null").select(
        "chain_id", "fill_id", "vault", "intent_id", "timestamp", "input_amount", "output_amount", "fee_amount", "fee_bps",
        *(F.col(f"{b}_sum").alias(b) for b in BALANCES), "policy_latest.*", text_flag("paused_latest").alias("paused"),
    )


def fill_fee_vs_ladder(t: EventTables, policy: DataFrame | None = None) -> DataFrame:
    """The fee rate of every fill beside the one that the vault's ladder gave just before it."""
    return with_fee(fills_with_state(t, policy), *BALANCES, "ladder_fee_bps").select(
        "chain_id", "fill_id", "vault", *BALANCES, "utilisation_bps", "ladder_fee_bps", "fee_bps",
        (F.col("fee_bps") - F.col("ladder_fee_bps")).alias("excess_bps"),
    )


def vault_limit_breaches(t: EventTables, policy: DataFrame | None = None) -> DataFrame:
    """Fills that broke a limit of their own vault as it stood just before them, a row for each limit.

    A share of capital is compared unrounded, and equality breaks nothing. Of a fill or a capital
    past 38 digits only the pause is known.
    """
    out, liquid, capital = F.col("output_amount"), F.col("liquid_balance"), plus(*map(F.col, BALANCES))
    # whole amounts exceed a share when they exceed it rounded down
    broken = {
        "PAUSED": (F.lit(None), F.col("paused")),
        "MAX_FILL": (F.col("max_fill_bps"), out > share_of(capital, F.col("max_fill_bps"))),
        "MAX_EXPOSURE": (
            F.col("max_exposure_bps"), plus(F.col("outstanding_exposure"), out) > share_of(capital, F.col("max_exposure_bps"))
        ),
        "RESERVE_FLOOR": (
            F.col("reserve_floor_bps"), minus(out, liquid) > share_of(negated(capital), F.col("reserve_floor_bps"))
        ),
    }
    limits = F.array(*(
        F.when(breaks, F.struct(F.lit(name).alias("limit_name"), bps.cast("bigint").alias("limit_bps")))
        for name, (bps, breaks) in broken.items()
    ))
    found = fills_with_state(t, policy).select("chain_id", "fill_id", "vault", "timestamp", F.explode(F.array_compact(limits)).alias("limit"))
    return found.select("chain_id", "fill_id", "limit.limit_name", "vault", "limit.limit_bps", "timestamp")


def fee_policy_backtest(t: EventTables, ladders: Sequence[tuple[int, ...]], policy: DataFrame | None = None) -> DataFrame:
    """What each vault's fills would have earned under each of `ladders`, and which it would have lost.

    A ladder holds the seven values of a policy in their order. It prices a fill by the balances
    before it and changes neither them nor later fills. A fill whose intent allowed less is lost.
    """
    options = F.array(*(
        F.struct(F.lit(i).cast("bigint").alias("ladder"), *(F.lit(v).cast("bigint").alias(f) for f, v in zip(POLICY_FIELDS, ladder, strict=True)))
        for i, ladder in enumerate(ladders, 1)
    ))
    base, mid, high, critical, *thresholds = (F.col(f"option.{f}") for f in POLICY_FIELDS)
    ceilings = fee_ceilings(t).select("intent_id", F.col("dest").try_cast("bigint").alias("chain_id"), "max_fee_bps")
    fills = fills_with_state(t, policy).join(ceilings, ["chain_id", "intent_id"], "left")
    measured = fills.withColumn("used", utilisation_floor(*map(F.col, BALANCES))).withColumn("option", F.explode(options))
    priced = measured.withColumn("rate", fee_for_tier(tier_at(F.col("used"), *thresholds), base, mid, high, critical))
    priced = priced.withColumn("lost", F.coalesce(F.col("rate") > F.col("max_fee_bps"), F.lit(False)))
    fee = F.col("input_amount").cast("double") * F.col("rate") / 10_000
    return priced.groupBy("chain_id", "vault", F.col("option.ladder").alias("ladder")).agg(
        F.count(F.lit(1)).alias("fills"), F.count_if("lost").alias("lost_fills"),
        F.coalesce(F.sum(F.when(~F.col("lost"), fee)), F.lit(0.0)).alias("fees"), sum0(F.col("fee_amount")).alias("charged_fees"),
    )


def _ranges_of(fee: Column) -> Column:
    """The range of each power of two that a fee lies in."""
    return F.array(*(F.struct(F.lit(k).alias("k"), F.shiftright(fee, k).alias("at")) for k in range(FEE_BITS + 1)))


def _ranges_up_to(fee: Column) -> Column:
    """The few ranges that together hold all fees from 0 to `fee`: one for each bit of fee + 1."""
    end = fee + 1
    ranges = (F.when(end.bitwiseAND(1 << k) != 0, F.struct(F.lit(k).alias("k"), (F.shiftright(end, k) - 1).alias("at"))) for k in range(FEE_BITS + 1))
    return F.filter(F.array(*ranges), lambda r: r.isNotNull())


def fill_candidates(open_intents: DataFrame, vaults: DataFrame) -> DataFrame:
    """For every open intent, how many vaults could fill it, and the cheapest of them.

    A candidate is an unpaused vault of the destination chain with at least the intent's amount
    and at most its fee. Intents that ask the same are answered once. Fees are split into ranges
    whose sizes are powers of two; in each range, vaults and questions are sorted by money, and a
    question counts the vaults in front of it. So no intent meets the vaults one by one.
    """
    asked = ["destination_chain_id", "amount", "max_fee_bps"]
    questions = open_intents.select(*asked).dropna().distinct().select(
        F.col("destination_chain_id").try_cast("bigint").alias("chain_id"), F.col("amount").alias("money"),
        F.explode(_ranges_up_to(F.col("max_fee_bps"))).alias("range"), F.struct(*asked).alias("question"),
    )
    offers = vaults.where(~F.col("paused") & (F.col("liquid_balance") >= 0) & F.col("current_fee_bps").isNotNull())
    offers = offers.dropDuplicates(["chain_id", "id"]).select(
        "chain_id", F.col("liquid_balance").alias("money"), F.explode(_ranges_of(F.col("current_fee_bps"))).alias("range"),
        F.struct(F.col("current_fee_bps").alias("fee"), "id").alias("offer"),
    )
    # sizes of amounts: buckets in the order of money, so that a common range is spread over tasks
    size = F.floor(F.log10(F.col("money").cast("double") + 1) * 16)
    rows = questions.unionByName(offers, allowMissingColumns=True).withColumn("size", size)
    range_, own = ["chain_id", "range"], ["chain_id", "range", "size"]
    richest_first = [F.col("money").desc(), F.col("question").isNotNull()]  # an equal vault comes before the question
    inside = Window.partitionBy(*own).orderBy(*richest_first).rowsBetween(Window.unboundedPreceding, 0)
    richer = Window.partitionBy(*range_).orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumns({"n": F.count("offer").over(inside), "best": F.min("offer").over(inside)})
    sizes = local.groupBy(*own).agg(F.count("offer").alias("all"), F.min("offer").alias("cheapest"))
    carried = sizes.select(*own, F.sum("all").over(richer).alias("all"), F.min("cheapest").over(richer).alias("cheapest"))
    met = local.where("question is not null").join(carried, own)
    answers = met.groupBy("question").agg(
        F.sum(F.col("n") + F.coalesce("all", F.lit(0))).alias("candidates"), F.min(F.least("best", "cheapest")).alias("best")
    ).select("question.*", "candidates", "best")
    return open_intents.join(answers, asked, "left").select(
        "source_chain_id", "id", "destination_chain_id", "amount", "max_fee_bps", "deadline",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("best.id").alias("best_vault"), F.col("best.fee").alias("best_fee_bps"),
    )
