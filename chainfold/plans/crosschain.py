"""Cross-chain resolution: an intent created on its source chain against the fills and
settlements recorded on its destination chain.

Everything keys on the intent id, so each step is one shuffle on that id; the
"earliest" fill and settlement are reduced per (chain, intent) before joining,
so a join never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.functions.columns import NUM_TYPE, ZERO_ADDRESS, sum0
from chainfold.plans.views import first_by_intent, union_all

MERGE_COLUMNS = (
    "source_chain_id", "id", "destination_chain_id", "created_at_timestamp", "fast_status", "canonical_status",
    "fill", "fill_vault", "fill_timestamp", "settlement", "settlement_outcome", "settlement_timestamp",
)


def merge_cross_chain(intents_df: DataFrame, fills_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """One row per intent, resolved on the chain its destinationChainId names.

    Also carries the first fill's amounts and way of delivery and the intent's sender,
    amount and wanted token for the reports built on the merge.
    """
    f1 = first_by_intent(
        fills_df, "intent_id",
        {"fill": "id", "fill_vault": "vault", "fill_timestamp": "timestamp",
         "fill_output": "output_amount", "fill_fee": "fee_amount",
         "delivered_via": "delivered_via", "amount_out": "amount_out"},
    ).withColumnRenamed("chain_id", "_dest")
    s1 = first_by_intent(
        settlements_df, "intent_id",
        {"settlement": "id", "settlement_outcome": "outcome", "settlement_timestamp": "timestamp"},
    ).withColumnRenamed("chain_id", "_dest2")
    i = intents_df.select(
        F.col("chain_id").alias("source_chain_id"), "id", "destination_chain_id", "created_at_timestamp",
        "sender", "amount", "token_out", "target_min_out",
    )
    dest = F.col("destination_chain_id")
    j = i.join(
        f1, (F.col("id") == f1["intent_id"]) & (dest == f1["_dest"].cast(NUM_TYPE)), "left"
    ).drop("intent_id", "_dest")
    j = j.join(
        s1, (F.col("id") == s1["intent_id"]) & (dest == s1["_dest2"].cast(NUM_TYPE)), "left"
    ).drop("intent_id", "_dest2")
    return j.withColumn(
        "fast_status", F.when(F.col("fill").isNotNull(), "FAST_FILLED").otherwise("PENDING")
    ).withColumn(
        "canonical_status", F.when(F.col("settlement").isNotNull(), "SETTLED").otherwise("PENDING")
    )


def open_intents(intents_df: DataFrame, fills_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Intents that nobody filled or settled on their destination chain yet, expired ones included.

    Their columns are those of `intents_df`, with `source_chain_id` for the chain that created them.
    """
    done = fills_df.select("chain_id", "intent_id").unionByName(settlements_df.select("chain_id", "intent_id")).select(
        F.col("chain_id").cast(NUM_TYPE).alias("destination_chain_id"), F.col("intent_id").alias("id")
    )
    named = intents_df.drop("source_chain_id").withColumnRenamed("chain_id", "source_chain_id")
    return named.join(done, ["destination_chain_id", "id"], "left_anti")


def fill_latency(merged: DataFrame) -> DataFrame:
    return merged.where(F.col("fill").isNotNull()).select(
        "source_chain_id", "id", "destination_chain_id", "created_at_timestamp", "fill_timestamp",
        (F.col("fill_timestamp") - F.col("created_at_timestamp")).alias("latency_seconds"),
    )


def settlement_latency(merged: DataFrame) -> DataFrame:
    return merged.where(F.col("fill").isNotNull() & F.col("settlement").isNotNull()).select(
        "source_chain_id", "id", "fill_timestamp", "settlement_timestamp", "settlement_outcome",
        (F.col("settlement_timestamp") - F.col("fill_timestamp")).alias("latency_seconds"),
    )


def route_volume(merged: DataFrame) -> DataFrame:
    return merged.groupBy("source_chain_id", "destination_chain_id").agg(
        F.count(F.lit(1)).alias("intents"),
        F.count(F.when(F.col("fast_status") == "FAST_FILLED", 1)).alias("filled"),
        F.count(F.when(F.col("canonical_status") == "SETTLED", 1)).alias("settled"),
        sum0(F.col("amount")).alias("amount"),
        sum0(F.col("fill_output")).alias("filled_output"),
        sum0(F.col("fill_fee")).alias("fees"),
    )


def trade_execution(merged: DataFrame) -> DataFrame:
    """How intents that ask for another token were served, per destination chain and token."""
    swapped = F.col("delivered_via") == "SWAP"
    return merged.where(F.col("token_out") != ZERO_ADDRESS).groupBy("destination_chain_id", "token_out").agg(
        F.count(F.lit(1)).alias("trades"), F.count("fill").alias("filled"), F.count_if(swapped).alias("swapped"),
        F.count_if(F.col("delivered_via") == "SWAP_FALLBACK").alias("fell_back"),
        F.count_if(swapped & (F.col("amount_out") < F.col("target_min_out"))).alias("below_minimum"),
        sum0(F.when(swapped, F.col("amount_out"))).alias("amount_out"),
    )


def intent_money_trail(merged: DataFrame, fills_df: DataFrame, settlements_df: DataFrame, fees: DataFrame) -> DataFrame:
    """Every intent with all that was paid, repaid, held and charged for it on its destination chain.

    `fees` are the fee events of vaults. The finding goes by the number of events, whatever their
    amounts: a recipient paid twice or never, a vault repaid twice or still waiting.
    """
    paid = {"RECIPIENT_FALLBACK": "fallback_paid", "LP_REIMBURSED": "reimbursed", "HELD_FOR_VAULT": "held"}
    charged = F.try_add("toProtocol_dec", "toLps_dec")
    events = union_all([
        fills_df.select("chain_id", "intent_id", F.lit("advanced").alias("kind"), F.col("output_amount").alias("value")),
        settlements_df.replace(paid, subset="outcome").select("chain_id", "intent_id", F.col("outcome").alias("kind"), F.col("amount").alias("value")),
        fees.select("chain_id", F.col("intentId").alias("intent_id"), F.lit("fees").alias("kind"), charged.alias("value")),
    ])
    kinds = ("advanced", *paid.values(), "fees")
    of = {k: F.col("kind") == k for k in kinds}
    totals = events.groupBy(F.col("chain_id").cast(NUM_TYPE).alias("destination_chain_id"), F.col("intent_id").alias("id")).agg(
        *(sum0(F.when(of[k], F.col("value"))).alias(k) for k in kinds), *(F.count_if(of[k]).alias(f"n_{k}") for k in kinds)
    )
    joined = merged.select("source_chain_id", "id", "destination_chain_id", "amount").join(totals, ["destination_chain_id", "id"], "left")
    fills, fallbacks, repaid, held = (F.coalesce(f"n_{k}", F.lit(0)) for k in kinds[:4])
    finding = (
        F.when(fills + fallbacks > 1, "PAID_TWICE").when(repaid > 1, "REPAID_TWICE").when(fills + fallbacks == 0, "UNPAID")
        .when((fills > 0) & (repaid == 0), F.when(held > 0, "HELD").otherwise("NOT_REIMBURSED")).otherwise("COMPLETE")
    )
    untouched = F.col("n_fees").isNull()
    return joined.select(
        "source_chain_id", "id", "destination_chain_id", "amount",
        *(F.when(untouched, F.lit(0)).otherwise(F.col(k)).cast(NUM_TYPE).alias(k) for k in kinds), finding.alias("finding"),
    )


def intent_lifecycle_sla(merged: DataFrame, latencies: tuple[int, ...]) -> DataFrame:
    """Shares of a route's intents of a day that were filled and settled within given seconds.

    Both run from creation; a missing fill or settlement never counts as within. One
    grouping counts all latencies, which then become rows.
    """
    def within(event: str, seconds: int) -> F.Column:
        taken = F.col(f"{event}_timestamp") - F.col("created_at_timestamp")
        return F.count_if(taken <= seconds) / F.count(F.lit(1))

    rows = F.array(*(
        F.struct(
            F.lit(s).cast("bigint").alias("within_seconds"), F.count(F.lit(1)).alias("intents"),
            within("fill", s).alias("filled_share"), within("settlement", s).alias("settled_share"),
        )
        for s in latencies
    ))
    day = F.to_date(F.date_from_unix_date(F.floor(F.col("created_at_timestamp") / 86_400).cast("int"))).alias("day")
    grouped = merged.groupBy("source_chain_id", "destination_chain_id", day).agg(rows.alias("r"))
    return grouped.select("source_chain_id", "destination_chain_id", "day", F.inline("r"))


def sender_activity(merged: DataFrame) -> DataFrame:
    return merged.groupBy("source_chain_id", "sender").agg(
        F.count(F.lit(1)).alias("intents"),
        F.count(F.when(F.col("fast_status") == "FAST_FILLED", 1)).alias("filled"),
        sum0(F.col("amount")).alias("amount"),
        F.min("created_at_timestamp").alias("first_created"),
        F.max("created_at_timestamp").alias("last_created"),
    )


def intent_status_summary(merged: DataFrame) -> DataFrame:
    return merged.groupBy("source_chain_id", "fast_status", "canonical_status", "settlement_outcome").agg(
        F.count(F.lit(1)).alias("intents"), sum0(F.col("amount")).alias("amount")
    )


# Relative accuracy of the quantile sketches: rank error about 1 / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_fill_latency_quantiles(latency: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("latency_seconds").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return latency.groupBy("source_chain_id", "destination_chain_id").agg(
        F.count(F.lit(1)).alias("fills"), q.alias("q")
    ).select(
        "source_chain_id", "destination_chain_id", "fills",
        F.col("q")[0].cast("double").alias("p50_seconds"), F.col("q")[1].cast("double").alias("p95_seconds"),
    )


def approx_fill_amount_quantiles(fills_df: DataFrame) -> DataFrame:
    """Sketch-based quantiles of fill output per vault; partial sketches merge, so a hot vault
    never gathers its values in one place."""
    amounts = fills_df.where(F.col("output_amount").isNotNull())
    q = F.percentile_approx(F.col("output_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return amounts.groupBy("chain_id", "vault").agg(F.count(F.lit(1)).alias("fills"), q.alias("q")).select(
        "chain_id", "vault", "fills",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def vault_cross_chain_summary(vaults_df: DataFrame) -> DataFrame:
    """Vault states of every chain rolled up per vault address."""
    return vaults_df.groupBy("id").agg(
        F.array_sort(F.collect_set("chain_id")).alias("chains"),
        sum0(F.col("liquid_balance")).alias("liquid_balance"),
        sum0(F.col("outstanding_exposure")).alias("outstanding_exposure"),
        sum0(F.col("total_fees_earned")).alias("total_fees_earned"),
        F.sum("fill_count").cast("bigint").alias("fill_count"),
        F.bool_or("paused").alias("paused_anywhere"),
    )


def union_deployments(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack one view from several deployments (chains or index versions), tagged by name.

    Columns missing from a deployment's schema (older versions) come back as NULL.
    """
    tagged = [df.withColumn("deployment", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
