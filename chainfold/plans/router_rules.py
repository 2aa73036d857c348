"""Intents that the router took although its rules or settings at that moment forbade them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.functions.columns import ZERO_ADDRESS
from chainfold.operators.chain_order import running
from chainfold.plans.earnings import router_states
from chainfold.plans.views import BUCKET_BLOCKS, ROUTER
from chainfold.sources.store import EventTables

FEE_DENOMINATOR = 10_000


def _exceeds(a: Column, b: Column) -> Column:
    """a > b for whole numbers of any size, given as text without leading zeros."""
    return (F.length(a) > F.length(b)) | ((F.length(a) == F.length(b)) & (a > b))


def router_rule_audit(t: EventTables, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """A row for every rule that a created intent breaks, by the settings made before it on its chain.

    A switch or limit that was never set forbids nothing; a destination that was never set is
    not allowed.
    """
    asked = router_states(t, bucket_blocks).where("created is not null").withColumn("destination", F.col("created.destinationChainId"))
    receivers = t.table(f"{ROUTER}__destination_configured").select(
        "chain_id", "block_number", "_seq", F.col("chainId").alias("destination"), "receiver"
    )
    routes = asked.unionByName(receivers, allowMissingColumns=True)
    routed = running(routes, ["chain_id", "destination"], latest=("receiver",), bucket_blocks=bucket_blocks)
    reused = t.table(f"{ROUTER}__intent_created").groupBy("chain_id", "sender", "nonce").agg(
        F.min("_seq").alias("first_use"), F.count(F.lit(1)).alias("uses")
    ).where("uses > 1")
    intents = routed.where("created is not null").select("*", "created.*").join(reused, ["chain_id", "sender", "nonce"], "left")
    trade = F.col("tokenOut") != ZERO_ADDRESS
    rules = {
        "ROUTER_PAUSED": F.col("paused") == "true",
        "TRADE_INTENTS_DISABLED": trade & (F.col("trades") == "false"),
        "INTENT_AMOUNT_ABOVE_CAP": _exceeds(F.col("amount"), F.col("max_amount")),
        "IN_FLIGHT_CAP_EXCEEDED": F.col("in_flight") > F.col("cap"),
        "DESTINATION_NOT_ALLOWED": F.coalesce("receiver_latest", F.lit(ZERO_ADDRESS)) == ZERO_ADDRESS,
        "DESTINATION_IS_SOURCE_CHAIN": F.col("destination") == F.col("chain_id").cast("string"),
        "DEADLINE_IN_PAST": F.col("deadline") < F.col("timestamp"),
        "FEE_CEILING_ABOVE_DENOMINATOR": F.col("maxFeeBps") > FEE_DENOMINATOR,
        "NONCE_ALREADY_USED": F.col("_seq") > F.col("first_use"),
        "ZERO_AMOUNT": F.col("amount") == "0",
    }
    broken = F.array_compact(F.array(*(F.when(breaks, F.lit(name)) for name, breaks in rules.items())))
    return intents.select(
        "chain_id", "block_number", "log_index", F.explode(broken).alias("rule"), "intent_id", "sender", "timestamp"
    )
