"""Daily increments: history sealed day by day, and a feed of what each day changed.

Both jobs ask what was known at the end of a past day. An event is known from the day its log
was first fetched, and a vault's event also needs a creation log at or before its block. One
join gives every event that day; after it, any number of missed days is caught up at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.functions.columns import NUM_TYPE, seq
from chainfold.operators.logs import canonical_logs
from chainfold.plans.crosschain import MERGE_COLUMNS
from chainfold.plans.views import FACTORY, ROUTER, VAULT, fills, settlements
from chainfold.sources.feed import Feed
from chainfold.sources.store import EventTables
from chainfold.sources.values import small_table

LOG = ("chain_id", "block_number", "block_hash", "log_index")
CHANGE_TYPES = (
    "source_chain_id bigint, id string, destination_chain_id decimal(38,0), created_at_timestamp bigint, fast_status string, "
    "canonical_status string, fill string, fill_vault string, fill_timestamp bigint, settlement string, settlement_outcome string, "
    "settlement_timestamp bigint"
)
RUNS = "run_date date, chain_id bigint, sealed_through bigint, sealed_rows bigint, late_rows bigint, hot_rows bigint"


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def known_since(t: EventTables, feed: Feed) -> DataFrame:
    """The decoded events with `known_on`, the date at whose end they were first known."""
    fetched = canonical_logs(feed.logs, feed.blocks).select(*LOG, utc_date(F.col("first_fetched_at")).alias("fetched_on"))
    events = t.events.join(fetched, [*LOG])
    # a vault has one creation log, or few where it is repeated
    creation = F.struct("block_number", "fetched_on")
    created = events.where(F.col("table_name") == f"{FACTORY}__vault_created").groupBy(
        "chain_id", F.lower(F.col("params")["vault"]).alias("address")
    ).agg(F.collect_set(creation).alias("creations"))
    found = F.array_min(F.transform(F.filter("creations", lambda c: c["block_number"] <= F.col("block_number")), lambda c: c["fetched_on"]))
    known = F.when(F.col("alias") == VAULT, F.greatest("fetched_on", found)).otherwise(F.col("fetched_on"))
    return events.join(created, ["chain_id", "address"], "left").withColumn("known_on", known).drop("creations", "fetched_on")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing was written there yet
        return small_table(spark, [], schema)


# ---------------------------------------------------------------------------- sealing
def sealed_limits(feed: Feed, chains: list[int]) -> DataFrame:
    """Each chain's finalized block as known at the end of every date on which logs were fetched."""
    dates = feed.logs.select(utc_date(F.col("fetched_at")).alias("run_date")).distinct()
    polls = feed.heads.groupBy("chain_id", utc_date(F.col("polled_at")).alias("run_date")).agg(F.max("finalized_block").alias("b"))
    days = dates.select("run_date", F.explode(F.lit(chains).cast("array<bigint>")).alias("chain_id"), F.lit(True).alias("run"))
    days = days.join(polls, ["chain_id", "run_date"], "full_outer")
    so_far = Window.partitionBy("chain_id").orderBy("run_date")
    return days.withColumn("sealed_through", F.max("b").over(so_far)).where("run").select("chain_id", "run_date", "sealed_through")


def seal_daily_increments(spark: SparkSession, t: EventTables, feed: Feed, out: str, until: str | None = None) -> DataFrame:
    """Seal what was finalized on every date after the last run (up to `until`), and return all runs.

    `sealed/run_date=...` gets the events that this date sealed, late arrivals included, and is
    never written again; `hot/run_date=...` holds what the last date left unsealed. A date counts
    once its rows are in `runs`. A run that was stopped before is repeated into the same folders.
    """
    runs = _read(spark, f"{out}/runs", RUNS)
    last = runs.agg(F.max("run_date")).first()[0]
    limits = sealed_limits(feed, t.catalogue.chains())
    before = Window.partitionBy("chain_id").orderBy("run_date")
    limits = limits.withColumn("previous", F.lag("sealed_through").over(before))
    limits = limits.where((F.col("run_date") > F.lit(last) if last else F.lit(True)) & (F.col("run_date") <= until if until else F.lit(True)))
    limits = limits.checkpoint()
    final = limits.agg(F.max("run_date")).first()[0]
    if final is None:
        return runs

    events = known_since(t, feed).where(F.col("known_on") <= F.lit(final))
    if last:
        hot = spark.read.schema(events.schema).parquet(f"{out}/hot/run_date={last}")
        events = events.where(F.col("known_on") > F.lit(last)).unionByName(hot)
    steps = limits.groupBy("chain_id").agg(F.sort_array(F.collect_list(F.struct("run_date", "sealed_through"))).alias("steps"))
    reached = F.filter("steps", lambda s: (s["sealed_through"] >= F.col("block_number")) & (s["run_date"] >= F.col("known_on")))
    placed = events.join(F.broadcast(steps), "chain_id").withColumn("run_date", F.get(reached, F.lit(0))["run_date"]).drop("steps")  # a row per chain
    placed.where("run_date is not null").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_date"
    ).parquet(f"{out}/sealed")
    placed.where("run_date is null").drop("run_date").write.mode("overwrite").parquet(f"{out}/hot/run_date={final}")

    sealed = _read(spark, f"{out}/sealed", "chain_id bigint, block_number bigint, run_date date, known_on date")
    sealed = sealed.join(F.broadcast(limits), ["chain_id", "run_date"]).groupBy("chain_id", "run_date").agg(  # a row per chain and date
        F.count("*").alias("sealed_rows"), F.count_if(F.col("block_number") <= F.col("previous")).alias("late_rows")
    )
    arrived = placed.groupBy("chain_id", F.greatest("known_on", F.lit(last)).alias("run_date")).agg(F.count("*").alias("arrived"))
    # what was hot after the last run counts as there before the first date of this one
    counted = limits.join(sealed, ["chain_id", "run_date"], "left").join(arrived, ["chain_id", "run_date"], "full_outer")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("sealed_rows", "late_rows", "arrived")}
    counted = counted.withColumns(counts).withColumn("hot_rows", F.sum(F.col("arrived") - F.col("sealed_rows")).over(before))
    new = counted.join(F.broadcast(limits.select("run_date").distinct()), "run_date", "left_semi").select(*runs.columns)
    new.coalesce(1).write.mode("append").parquet(f"{out}/runs")
    return spark.read.schema(RUNS).parquet(f"{out}/runs")


# ---------------------------------------------------------------------------- change feed
def _first_as_known(rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The earliest row of an intent on a chain, again for every date that put another one first."""
    packed = F.struct(seq().alias("at"), *(F.col(v).alias(k) for k, v in fields.items()))
    daily = rows.groupBy("chain_id", "intent_id", "known_on").agg(F.min(packed).alias("first"))
    so_far = Window.partitionBy("chain_id", "intent_id").orderBy("known_on")
    best = F.min("first").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("first", best).withColumn("before", F.lag("first").over(so_far)).where(
        "before is null or before.at > first.at"
    ).drop("before")


def intent_changes(intents: DataFrame, filled: DataFrame, settled: DataFrame) -> DataFrame:
    """Every state of an intent at the end of a date on which it was new or changed.

    The inputs are intents, fills and settlements with `known_on`. A late log can put an earlier
    fill or settlement first, which replaces the one reported before.
    """
    events = {
        "fill": _first_as_known(filled, {"fill": "id", "fill_vault": "vault", "fill_timestamp": "timestamp"}),
        "settlement": _first_as_known(settled, {"settlement": "id", "settlement_outcome": "outcome", "settlement_timestamp": "timestamp"}),
    }
    intent = F.struct(F.col("chain_id").alias("source_chain_id"), "id", "destination_chain_id", "created_at_timestamp", "block_number", "log_index")
    created = intents.select(intent.alias("intent"), F.col("known_on").alias("date"))
    parts = created
    for name, first in events.items():
        there = (F.col("intent.id") == F.col("intent_id")) & (F.col("intent.destination_chain_id") == F.col("chain_id").cast(NUM_TYPE))
        # what was known before the intent shows on the intent's own date
        met = created.join(first, there).groupBy("intent", F.greatest("date", "known_on").alias("date")).agg(F.max_by("first", "known_on").alias(name))
        parts = parts.unionByName(met, allowMissingColumns=True)
    dates = parts.groupBy("intent", "date").agg(*(F.max(name).alias(name) for name in events))
    so_far = Window.partitionBy("intent").orderBy("date")
    states = dates.withColumns({name: F.last(name, ignorenulls=True).over(so_far) for name in events} | {"n": F.row_number().over(so_far)})
    return states.select(
        F.col("date").alias("delivery_date"), F.when(F.col("n") == 1, "NEW").otherwise("CHANGED").alias("change"), "intent.*",
        F.when(F.col("fill").isNotNull(), "FAST_FILLED").otherwise("PENDING").alias("fast_status"),
        F.when(F.col("settlement").isNotNull(), "SETTLED").otherwise("PENDING").alias("canonical_status"),
        "fill.fill", "fill.fill_vault", "fill.fill_timestamp",
        "settlement.settlement", "settlement.settlement_outcome", "settlement.settlement_timestamp",
    ).select("delivery_date", "change", *MERGE_COLUMNS)


def publish_intent_changes(spark: SparkSession, t: EventTables, feed: Feed, out: str, until: str | None = None) -> DataFrame:
    """Publish the changes of every date after the last published one (up to `until`), and return all.

    `changes/delivery_date=...` gets the changes of a date, and `intents/through=...` the state of
    all intents after the last one; a date counts once it stands in `published`. Only intents that a
    newly known event names are worked out again. A repeated run finds nothing to publish.
    """
    changes = "change string, " + CHANGE_TYPES + ", delivery_date date"
    last = _read(spark, f"{out}/published", "through date").agg(F.max("through")).first()[0]
    known = known_since(t, feed).select("chain_id", "block_number", "log_index", "known_on", F.col("params")["intentId"].alias("intent_id"))
    known = known.where(F.col("intent_id").isNotNull() & (F.col("known_on") <= until if until else F.lit(True))).checkpoint()
    new = known.where(F.col("known_on") > F.lit(last)) if last else known
    final = new.agg(F.max("known_on")).first()[0]
    if final is None:
        return _read(spark, f"{out}/changes", changes)

    touched = known.join(new.select("intent_id").distinct(), "intent_id", "left_semi")
    created = t.table(f"{ROUTER}__intent_created").select(
        "chain_id", "block_number", "log_index", F.col("intentId").alias("id"), F.col("destinationChainId_dec").alias("destination_chain_id"),
        F.col("block_timestamp").alias("created_at_timestamp"),
    )
    dated = [df.join(touched.drop("intent_id"), ["chain_id", "block_number", "log_index"]) for df in (created, fills(t), settlements(t))]
    found = intent_changes(*dated)
    found = found.where(F.col("delivery_date") > F.lit(last)) if last else found
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_date").parquet(f"{out}/changes")

    written = _read(spark, f"{out}/changes", changes)
    fresh = written.where(F.col("delivery_date") > F.lit(last)) if last else written
    key = ["source_chain_id", "id", "created_at_timestamp"]
    state = fresh.groupBy(*key).agg(F.max_by(F.struct(*MERGE_COLUMNS), "delivery_date").alias("s")).select("s.*")
    if last:
        before = spark.read.schema(CHANGE_TYPES).parquet(f"{out}/intents/through={last}")
        state = before.join(state.select(*key), key, "left_anti").select(*MERGE_COLUMNS).unionByName(state)
    state.write.mode("overwrite").parquet(f"{out}/intents/through={final}")
    small_table(spark, [(final,)], "through date").write.mode("append").parquet(f"{out}/published")
    return written


def published_intents(spark: SparkSession, out: str) -> DataFrame:
    """The state of all intents after the last published date."""
    last = _read(spark, f"{out}/published", "through date").agg(F.max("through")).first()[0]
    return small_table(spark, [], CHANGE_TYPES) if last is None else spark.read.schema(CHANGE_TYPES).parquet(f"{out}/intents/through={last}")
