"""How the money of vaults is used: what they wait for, and what it earns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.functions.columns import minus, sum0
from chainfold.plans.reports import next_in_order
from chainfold.plans.views import BUCKET_BLOCKS, VAULT, running_balances, vault_movements, vault_policy
from chainfold.sources.store import EventTables

DAY, YEAR = 86_400, 31_536_000
#: Age bands of advances and the age in seconds at which each ends.
AGE_BANDS = (("lt_1h", 3_600), ("1h_1d", DAY), ("1d_7d", 7 * DAY))
OLDEST_BAND = "ge_7d"


def latest_block_time(blocks: DataFrame) -> DataFrame:
    """The time up to which each chain is known, one row per chain."""
    return F.broadcast(blocks.groupBy("chain_id").agg(F.max("block_timestamp").alias("as_of")))


def exposure_aging(t: EventTables, blocks: DataFrame) -> DataFrame:
    """Advances that vaults still wait for, per vault and age since the intent's first fill.

    An advance is what a vault paid for one intent and has not got back; a surplus on one intent
    never offsets another.
    """
    intent = ["chain_id", F.col("address").alias("vault"), F.col("intentId").alias("intent_id")]
    paid = t.table(f"{VAULT}__fast_filled").select(*intent, F.col("outputAmount_dec").alias("paid"), F.col("block_timestamp").alias("filled_at"))
    cleared = t.table(f"{VAULT}__reimbursement_recorded").select(*intent, F.col("exposureCleared_dec").alias("cleared"))
    advances = paid.unionByName(cleared, allowMissingColumns=True).groupBy("chain_id", "vault", "intent_id").agg(
        minus(sum0(F.col("paid")), sum0(F.col("cleared"))).alias("open"), F.min("filled_at").alias("filled_at")
    ).where("open > 0 and filled_at is not null")
    age = F.col("as_of") - F.col("filled_at")
    band = F.coalesce(*(F.when(age < end, F.lit(name)) for name, end in AGE_BANDS), F.lit(OLDEST_BAND))
    return advances.join(latest_block_time(blocks), "chain_id").groupBy("chain_id", "vault", band.alias("band")).agg(
        F.count(F.lit(1)).alias("advances"), sum0(F.col("open")).alias("amount"), F.min("filled_at").alias("oldest_fill_timestamp")
    )


def _day_of(timestamp: Column) -> Column:
    return F.floor(timestamp / DAY).cast("int")


def vault_yield_daily(
    t: EventTables, blocks: DataFrame, policy: DataFrame | None = None, bucket_blocks: int = BUCKET_BLOCKS
) -> DataFrame:
    """Each day's fees for liquidity providers against the capital the vault held over that day.

    Capital holds from one movement to the next, the last until the chain's latest block, and is
    averaged over time. Days without movements count as well.
    """
    vault = ["chain_id", "vault"]
    moves = running_balances(vault_movements(t, policy if policy is not None else vault_policy(t)), bucket_blocks)
    held = next_in_order(moves, vault, "block_timestamp", bucket_blocks, "next").join(latest_block_time(blocks), "chain_id")
    liquid, exposure = (F.coalesce(c, F.lit(0)) for c in ("liquid_balance", "outstanding_exposure"))
    held = held.select(
        *vault, F.try_add(liquid, exposure).alias("capital"), (liquid.cast("double") + exposure.cast("double")).alias("rough"), F.col("block_timestamp").alias("since"), F.coalesce("next", "as_of").alias("until"),
    )
    days = held.where("until > since").withColumn("day", F.explode(F.sequence(_day_of(F.col("since")), _day_of(F.col("until") - 1))))
    start = F.col("day").cast("bigint") * DAY
    days = days.withColumn("seconds", F.least("until", start + DAY) - F.greatest("since", start))
    area = F.try_multiply("capital", "seconds")
    exact = F.when(F.count(area) == F.count(F.lit(1)), F.try_sum(area)).cast("double")
    # doubles stand in where a product or sum is past 38 digits
    area = F.coalesce(exact, F.sum(F.col("rough") * F.col("seconds")))
    by_day = days.groupBy(*vault, "day").agg(F.sum("seconds").alias("seconds"), (area / F.sum("seconds")).alias("average_capital"))
    fees = t.table(f"{VAULT}__fees_accrued").groupBy("chain_id", F.col("address").alias("vault"), _day_of(F.col("block_timestamp")).alias("day"))
    fees = fees.agg(F.struct(sum0(F.col("toLps_dec")).alias("sum")).alias("fees"))
    lp_fees = F.when(F.col("fees").isNull(), F.lit(0)).otherwise(F.col("fees.sum")).cast("decimal(38,0)")
    rate = F.when(F.col("average_capital") > 0, F.col("lp_fees").cast("double") / F.col("average_capital") * YEAR / F.col("seconds"))
    return by_day.join(fees, [*vault, "day"], "left").withColumn("lp_fees", lp_fees).select(
        *vault, F.date_from_unix_date("day").alias("day"), "seconds", "average_capital", "lp_fees", rate.alias("yearly_rate")
    )
