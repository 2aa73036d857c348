"""The work queue of a filling agent: intents that nobody has filled or settled yet.

A stream over the events that a `StreamIndexer` stores groups them by intent: what was created,
and on which chains it was filled or settled. Spark keeps both sets in its state store, so a
batch costs as much as it brings, however long the history is, and either side may arrive
first. Sets take an event only once, so replayed batches and repeated files change nothing.

With many intents, let `spark.sql.streaming.stateStore.providerClass` name the RocksDB store,
which keeps its state on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainfold.functions.columns import NUM_TYPE
from chainfold.plans.views import RECEIVER_ABI, ROUTER, VAULT
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import Feed
from chainfold.sources.store import last_version, make_folder, remove_folder
from chainfold.sources.values import small_table
from chainfold.streaming.indexer import EVENT_SCHEMA, StreamIndexer, file_stream, log_stream

SETTLING = ("LpReimbursed", "RecipientPaidByFallback", "HeldForVault")
OPEN_INTENTS = (
    "source_chain_id bigint, id string, destination_chain_id decimal(38,0), sender string, recipient string, "
    "token_out string, amount decimal(38,0), target_min_out decimal(38,0), max_fee_bps bigint, "
    "deadline decimal(20,0), created_at_timestamp bigint"
)


def by_intent(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per intent id: the rows of its creations, and the chains it was filled or settled on."""
    created = catalogue.spec(f"{ROUTER}__intent_created")
    settled = [s.name for s in catalogue.table_specs() if s.abi_name == RECEIVER_ABI and s.event_name in SETTLING]
    typed = events.select("table_name", "chain_id", "block_number", "log_index", "block_timestamp", *created.typed_columns())
    intent = F.struct(
        F.col("chain_id").alias("source_chain_id"), F.col("intentId").alias("id"),
        F.col("destinationChainId_dec").alias("destination_chain_id"), "sender", "recipient",
        F.col("tokenOut").alias("token_out"), F.col("amount_dec").alias("amount"),
        F.col("targetMinOut_dec").alias("target_min_out"), F.col("maxFeeBps").alias("max_fee_bps"), "deadline",
        F.col("block_timestamp").alias("created_at_timestamp"), "block_number", "log_index",
    )
    return typed.where(F.col("table_name").isin(created.name, f"{VAULT}__fast_filled", *settled)).groupBy("intentId").agg(
        F.collect_set(F.when(F.col("table_name") == created.name, intent)).alias("created"),
        F.collect_set(F.when(F.col("table_name") != created.name, F.col("chain_id").cast(NUM_TYPE))).alias("done_on"),
    )


def still_open(intents: DataFrame) -> DataFrame:
    """The intents of `by_intent` that nothing has happened to on their destination chain."""
    each = intents.select("done_on", F.inline("created"))
    done = F.coalesce(F.array_contains("done_on", F.col("destination_chain_id")), F.lit(False))
    return each.where(~done).drop("done_on", "block_number", "log_index")


class OpenIntents:
    """Keeps a written table of open intents current from the events under `events`.

    Every batch writes the table anew, without the intents that were filled or settled, and then
    commits it, so readers see whole tables only. How often that happens is set by the trigger.
    """

    def __init__(self, spark: SparkSession, catalogue: Catalogue, events: str, out: str):
        self.spark, self.catalogue, self.events, self.out = spark, catalogue, events, out.rstrip("/")
        self.written: list[str] = []

    def follow(self, every: str | None = None) -> StreamingQuery:
        """Follow new events `every` so often until stopped; without `every`, take up those there now and end."""
        make_folder(self.spark, self.events)  # the indexer may not have stored any yet
        stream = file_stream(self.spark, f"{EVENT_SCHEMA}, batch_id int, table_name string").parquet(self.events)
        changed = by_intent(stream, self.catalogue).writeStream.outputMode("update").foreachBatch(self.update)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return changed.option("checkpointLocation", f"{self.out}/_checkpoint").trigger(**trigger).start()

    def update(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows of the changed intents; a repeated batch starts from the same table."""
        changed = changed.persist()
        before = self.table(before=batch_id)
        kept = before.join(changed.select(F.col("intentId").alias("id")), "id", "left_anti").select(*before.columns)
        path = f"{self.out}/versions/{batch_id}"
        kept.unionByName(still_open(changed)).write.mode("overwrite").parquet(path)
        small_table(self.spark, [(batch_id,)], "version bigint").write.mode("append").parquet(f"{self.out}/commits")
        changed.unpersist()
        self.written.append(path)
        while len(self.written) > 2:  # readers of the last table may still be at work
            remove_folder(self.spark, self.written.pop(0))

    def table(self, before: int | None = None) -> DataFrame:
        """The open intents as of the last batch (or the last one below `before`)."""
        version = last_version(self.spark, f"{self.out}/commits", before)
        if version is None:
            return small_table(self.spark, [], OPEN_INTENTS)
        return self.spark.read.schema(OPEN_INTENTS).parquet(f"{self.out}/versions/{version}")


class OpenIntentsFollower:
    """Follows a landing folder of feed deliveries down to the table of open intents.

    Two streams run side by side: one indexes the logs, the other keeps the queue. Started again
    with the same `out`, both go on where they were stopped.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, landing: str, out: str,
        headers: Callable[[], DataFrame] | None = None, files_per_batch: int = 1,
    ):
        out = out.rstrip("/")
        self.logs = log_stream(spark, landing, feed.logs.schema, files_per_batch)
        self.indexer = StreamIndexer(spark, feed, f"{out}/index", headers=headers, keep_totals=False)
        self.queue = OpenIntents(spark, self.indexer.catalogue, f"{out}/index/events", f"{out}/open-intents")
        self.checkpoint = f"{out}/index/_checkpoint"
        self.running: list[StreamingQuery] = []

    def start(self, every: str) -> "OpenIntentsFollower":
        """Take up new deliveries `every` so often (as "1 minute") until `stop`."""
        self.running = [self.indexer.follow(self.logs, self.checkpoint, every), self.queue.follow(every)]
        return self

    def catch_up(self) -> DataFrame:
        """Wait until everything delivered by now is in the table, and return it."""
        for query in self.running:  # first the index, then the queue that reads it
            query.processAllAvailable()
        return self.queue.table()

    def stop(self) -> None:
        for query in reversed(self.running):
            query.stop()
        self.running = []
