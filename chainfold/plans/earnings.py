"""What liquidity providers earn, and the money that the router has in flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.functions.columns import negated, sum0
from chainfold.operators.chain_order import running
from chainfold.plans.reports import next_in_order
from chainfold.plans.views import BUCKET_BLOCKS, ROUTER, VAULT, union_all, vault_policy
from chainfold.sources.store import EventTables

#: Fees per share are summed in two exact parts: down to 10^-6, and the rest down to 10^-34.
COARSE, FINE = "decimal(38,6)", "decimal(38,34)"


def _positions(t: EventTables, known: DataFrame, bucket_blocks: int) -> DataFrame:
    """Every change of a holder's shares, with the weight it leaves and how that changed."""
    base = ["chain_id", F.col("address").alias("vault"), "block_number", "_seq"]
    changes = union_all([
        t.table(f"{VAULT}__deposit").select(*base, F.col("receiver").alias("holder"), F.col("shares_dec").alias("change")),
        t.table(f"{VAULT}__withdraw").select(*base, F.col("shareOwner").alias("holder"), negated(F.col("shares_dec")).alias("change")),
    ]).where("change is not null").join(known, ["chain_id", "vault"], "left_semi")
    # doubles stand in where a sum is past 38 digits
    changes = changes.withColumn("rough", F.col("change").cast("double"))
    held = running(changes, ["chain_id", "vault", "holder"], sums=("change", "rough"), bucket_blocks=bucket_blocks)

    def weight(shares: Column) -> Column:
        return F.greatest(shares, F.lit(0))

    exact, rough = F.col("change_sum"), F.coalesce(F.col("change_sum").cast("double"), F.col("rough_sum"))
    return held.select(
        "chain_id", "vault", "holder", "block_number", "_seq", weight(rough).alias("weight"),
        F.try_subtract(weight(exact), weight(F.try_subtract(exact, "change"))).alias("exact_change"),
        (weight(rough) - weight(rough - F.col("rough"))).alias("rough_change"),
    )


def lp_fee_earnings(t: EventTables, policy: DataFrame | None = None, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """What each holder earned in fees from each vault, by the shares held when every fee accrued.

    A fee adds its amount per share to the vault's running total of fees per share. A holder
    earns, for every stretch with unchanged shares, those shares times the growth of that total,
    so fees and holders never meet one by one. Fees that accrue while nobody has a positive
    position go to the null holder.
    """
    policy = policy if policy is not None else vault_policy(t)
    known = policy.select("chain_id", "vault").distinct()
    vault = ["chain_id", "vault"]
    positions = _positions(t, known, bucket_blocks)
    fees = t.table(f"{VAULT}__fees_accrued").select(
        "chain_id", F.col("address").alias("vault"), "block_number", "_seq", F.col("toLps_dec").alias("fee")
    ).where("fee is not null").join(known, vault, "left_semi")
    history = positions.unionByName(fees, allowMissingColumns=True)
    shared = running(history, vault, sums=("exact_change", "rough_change"), start=0, bucket_blocks=bucket_blocks)
    shares = F.coalesce(F.col("exact_change_sum").cast("double"), F.col("rough_change_sum"))
    per_share = F.when(shares > 0, F.col("fee").cast("double") / shares)
    split = shared.withColumn("per_share", per_share).withColumn("coarse", F.col("per_share").try_cast(COARSE))
    split = split.withColumn("fine", (F.col("per_share") - F.col("coarse").cast("double")).try_cast(FINE))
    split = split.drop("exact_change", "rough_change").checkpoint()  # read several times below
    unheld = split.where("fee > 0 and per_share is null").groupBy(*vault).agg(sum0(F.col("fee")).cast("double").alias("earned"))

    grown = running(
        split.select(*vault, "holder", "block_number", "_seq", "weight", "coarse", "fine"), vault,
        sums=("coarse", "fine"), start=0, bucket_blocks=bucket_blocks,
    ).withColumn("total", F.struct("coarse_sum", "fine_sum"))
    last = grown.groupBy(*vault).agg(F.max_by("total", "_seq").alias("last"))
    stretches = next_in_order(grown.where("holder is not null"), [*vault, "holder"], "total", bucket_blocks, "until")
    stretches = stretches.where("weight > 0").join(last, vault).withColumn("until", F.coalesce("until", "last"))

    def growth(part: str) -> Column:
        return (F.col(f"until.{part}_sum") - F.col(f"total.{part}_sum")).cast("double")

    earned = F.sum(F.col("weight") * (growth("coarse") + growth("fine")))
    held = stretches.groupBy(*vault, "holder").agg(earned.alias("earned"))
    nobody = unheld.select(*vault, F.lit(None).cast("string").alias("holder"), "earned")
    return held.unionByName(nobody).where("earned > 0")


def router_states(t: EventTables, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """Every intent and release beside the router's value in flight after it and the settings in force then.

    One contract holds all rows of a chain, so all of them run along from bucket to bucket. An
    intent's own event is in `created`.
    """
    base = ["chain_id", "block_number", "log_index", "_seq", F.col("block_timestamp").alias("timestamp")]
    event = F.struct("sender", "amount", "tokenOut", "destinationChainId", "maxFeeBps", "deadline", "nonce")
    rows = union_all([
        t.table(f"{ROUTER}__intent_created").select(
            *base, F.col("intentId").alias("intent_id"), F.col("amount_dec").alias("change"), event.alias("created")
        ),
        t.table(f"{ROUTER}__in_flight_released").select(
            *base, F.col("intentId").alias("intent_id"), negated(F.col("amount_dec")).alias("change")
        ),
        t.table(f"{ROUTER}__limits_configured").select(
            *base, F.struct("maxIntentAmount", F.col("maxInFlightValue_dec").alias("cap")).alias("limits")
        ),
        t.table(f"{ROUTER}__paused_set").select(*base, "paused"),
        t.table(f"{ROUTER}__trade_intents_allowed_set").select(*base, F.col("allowed").alias("trades")),
    ])
    settings = ("limits", "paused", "trades")
    run = running(rows, ["chain_id"], sums=("change",), latest=settings, start=0, bucket_blocks=bucket_blocks)
    return run.where(" and ".join(f"{s} is null" for s in settings)).select(
        "chain_id", "block_number", "log_index", "_seq", "timestamp", "intent_id", "created", "change",
        F.col("change_sum").alias("in_flight"), F.col("limits_latest.cap").alias("cap"),
        F.col("limits_latest.maxIntentAmount").alias("max_amount"), F.col("paused_latest").alias("paused"), F.col("trades_latest").alias("trades"),
    )


def router_in_flight_history(t: EventTables, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """The router's value in flight after every intent and release, beside the cap in force then."""
    return router_states(t, bucket_blocks).select(
        "chain_id", "block_number", "log_index", "timestamp", "intent_id", "change", "in_flight", "cap",
        (F.col("in_flight") > F.col("cap")).alias("over_cap"),
    )
