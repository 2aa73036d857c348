"""Index jobs and feed reports: typed-table writer, tiers, windowed backfill,
coverage, status and quality reports."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chainfold.operators.index import IndexRun
from chainfold.operators.logs import canonical_headers, flag_canonical
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import Feed
from chainfold.sources.store import EventTables, write_events
from chainfold.sources.values import small_table

#: Backfill windows whose events one job writes.
WINDOWS_AT_ONCE = 32
SUMMARY_SCHEMA = "chain_id bigint, table_name string, row_count bigint, min_block bigint, max_block bigint"


def finalized_heads(heads: DataFrame) -> DataFrame:
    """Greatest non-null finalized block per chain over all polls and providers."""
    return heads.groupBy("chain_id").agg(F.max("finalized_block").alias("finalized"))


def filter_finalized(events: DataFrame, heads: DataFrame) -> DataFrame:
    """Events in blocks at or below their chain's finalized head; chains without one keep nothing."""
    fin = F.broadcast(finalized_heads(heads))  # one row per chain
    return events.join(fin, "chain_id").where(F.col("block_number") <= F.col("finalized")).drop("finalized")


def table_summary(spark: SparkSession, events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Row count and block range per (chain of the manifest, typed table), zeros included."""
    # one row per (manifest chain, table): configuration only, tens of rows
    spine = F.broadcast(small_table(
        spark, [(c, spec.name) for c in catalogue.chains() for spec in catalogue.table_specs()],
        "chain_id bigint, table_name string",
    ))
    counts = events.groupBy("chain_id", "table_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
    )
    return spine.join(counts, ["chain_id", "table_name"], "left").select(
        "chain_id", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "min_block", "max_block",
    )


def write_typed_tables(spark: SparkSession, tables: EventTables, out: str, non_empty: set[str]) -> None:
    """Write every typed table under `out/<name>`, partitioned by chain; empty ones keep their schema."""
    for spec in tables.catalogue.table_specs():
        df = tables.table(spec.name)
        path = f"{out}/{spec.name}"
        if spec.name in non_empty:
            df.write.mode("overwrite").partitionBy("chain_id").parquet(path)
        else:
            small_table(spark, [], spec.schema).coalesce(1).write.mode("overwrite").parquet(path)


def ingest_event_tables(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """The index job: registry, quarantine, event store and 36 typed tables written under `out`.

    Overwrite semantics make reruns idempotent. Returns row counts and block
    ranges per (chain, table), zeros included.
    """
    from chainfold.plans.index import build_index

    index = build_index(spark, feed, out)
    summary = table_summary(spark, index.tables.events, index.catalogue)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    non_empty = {r.table_name for r in summary.where("row_count > 0").select("table_name").distinct().collect()}
    write_typed_tables(spark, index.tables, f"{out}/tables", non_empty)
    return summary


# ---------------------------------------------------------------------------- tiers
def seal_event_history(spark: SparkSession, events: DataFrame, heads: DataFrame, catalogue: Catalogue, out: str) -> DataFrame:
    """Split the event store at each chain's finalized head into sealed and hot tiers.

    Both tiers are rewritten with overwrite, so running again on the same inputs
    leaves the same contents, and every event lands in exactly one tier.
    """
    fin = F.broadcast(finalized_heads(heads))
    tagged = events.join(fin, "chain_id", "left").withColumn(
        "tier",
        F.when(F.col("finalized").isNotNull() & (F.col("block_number") <= F.col("finalized")), "sealed").otherwise("hot"),
    )
    for tier in ("sealed", "hot"):
        write_events(tagged.where(F.col("tier") == tier).drop("tier", "finalized"), f"{out}/{tier}")
    counts = (
        spark.read.parquet(f"{out}/sealed").groupBy("chain_id").agg(F.count(F.lit(1)).alias("sealed_rows"))
        .join(spark.read.parquet(f"{out}/hot").groupBy("chain_id").agg(F.count(F.lit(1)).alias("hot_rows")),
              "chain_id", "full_outer")
    )
    return (
        catalogue.chains_frame(spark).join(fin, "chain_id", "left").join(counts, "chain_id", "left")
        .select(
            "chain_id", F.col("finalized").alias("sealed_through"),
            F.coalesce("sealed_rows", F.lit(0)).cast("bigint").alias("sealed_rows"),
            F.coalesce("hot_rows", F.lit(0)).cast("bigint").alias("hot_rows"),
        )
    )


def read_hot_and_sealed(spark: SparkSession, tiers: str, catalogue: Catalogue, table: str) -> DataFrame:
    """One typed table read as the union of its sealed and hot tiers, tagged by tier."""
    parts = []
    for tier in ("sealed", "hot"):
        t = EventTables.read(spark, f"{tiers}/{tier}", catalogue)
        parts.append(t.table(table).select("chain_id", "block_number", "log_index", "tx_hash", F.lit(tier).alias("tier")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------- windowed backfill
def _windows(spark, feed: Feed, catalogue: Catalogue, window: int) -> DataFrame:
    """Per chain: first block (least fixed start_block) and last block of the headers."""
    starts = small_table(
        spark, [(c, s) for c, _, _, _, s in catalogue.fixed if s is not None], "chain_id bigint, start_block bigint"
    ).groupBy("chain_id").agg(F.min("start_block").alias("first_block"))
    last = feed.blocks.groupBy("chain_id").agg(F.max("block_number").alias("last_block"))
    return starts.join(last, "chain_id")


def backfill_by_block_windows(
    spark: SparkSession, feed: Feed, out: str, window: int = 4000, stop_after_commits: int | None = None
) -> DataFrame:
    """Cold catch-up in consecutive block windows per chain, committing each window.

    The vault registry is found first, with one narrow scan of the factories' logs, and kept
    under a new version; a vault's creation block says from where on its logs count. The rows
    of watched contracts are then laid out by window, so that a window reads its own rows only.
    One job classifies, decodes and writes the next few windows; each of them then adds a row
    to `progress`. A restart goes on with the first window without such a row; what a stopped
    job left of a window is overwritten.
    """
    cat = Catalogue.load(feed.contracts, feed.signatures)
    run = IndexRun(feed, cat, spark)
    version = uuid.uuid4().hex
    run.registry().write.parquet(f"{out}/registry/{version}")
    registry = spark.read.parquet(f"{out}/registry/{version}")
    bounds = F.broadcast(_windows(spark, feed, cat, window))  # a row per chain
    done = _read_or_none(spark, f"{out}/progress", "chain_id bigint, window_id bigint")
    number = F.floor((F.col("block_number") - F.col("first_block")) / window).cast("bigint")

    def by_window(rows: DataFrame) -> DataFrame:
        inside = F.col("block_number").between(F.col("first_block"), F.col("last_block"))
        numbered = rows.join(bounds, "chain_id").where(inside).withColumns({"chain": F.col("chain_id"), "window": number})
        return numbered.drop("first_block", "last_block")

    rows = run.watched(registry)
    todo = by_window(rows.select(*[c for c in rows.columns if not c.startswith("raw_")])).join(
        F.broadcast(done.select(F.col("chain_id").alias("chain"), F.col("window_id").alias("window"))),
        ["chain", "window"], "left_anti",
    )
    todo.repartitionByRange("chain", "window", "block_number", "log_index").sortWithinPartitions("chain", "window").write.partitionBy(
        "chain", "window"
    ).parquet(f"{out}/windows/{version}")
    laid_out = spark.read.schema(todo.schema).parquet(f"{out}/windows/{version}")
    windows = islice(laid_out.select("chain", "window").distinct().orderBy("chain", "window").toLocalIterator(), stop_after_commits)
    while together := list(islice(windows, WINDOWS_AT_ONCE)):
        here = reduce(or_, [(F.col("chain") == w.chain) & (F.col("window") == w.window) for w in together])
        events = run.events(run.classified(watched=laid_out.where(here).drop("chain", "window")))
        by_window(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "chain", "window"
        ).parquet(f"{out}/events")
        for w in together:
            small_table(spark, [(w.chain, w.window)], "chain_id bigint, window_id bigint").write.mode("append").parquet(
                f"{out}/progress"
            )
    written = _read_or_none(spark, f"{out}/events", "chain_id bigint, table_name string, block_number bigint")
    return table_summary(spark, written, cat)


def _read_or_none(spark: SparkSession, path: str, empty_schema: str | None):
    """A written table, or an empty frame (or None) when nothing was committed there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None if empty_schema is None else small_table(spark, [], empty_schema)


# ---------------------------------------------------------------------------- feed reports
# Address-hash slices per selector for distinct counting; slices are disjoint, so their counts add up.
DISTINCT_SLICES = 64


def topic_coverage(canonical: DataFrame, signatures: DataFrame) -> DataFrame:
    """Observed selectors per chain with log and address counts, flagged when undeclared.

    One selector (a token's Transfer) can carry a third of the feed, so distinct
    addresses are counted per (selector, address-hash slice) and the slice counts
    summed: exact, and no selector's addresses meet in a single task.
    """
    declared = F.broadcast(signatures.select(F.lower("topic0").alias("topic0")).distinct().withColumn("declared", F.lit(True)))
    per_address = canonical.groupBy(
        "chain_id", F.get(F.col("topics"), 0).alias("topic0"), "address"
    ).agg(F.count(F.lit(1)).alias("n"))
    seen = (
        per_address.groupBy("chain_id", "topic0", F.pmod(F.xxhash64("address"), F.lit(DISTINCT_SLICES)).alias("_slice"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("a"))
        .groupBy("chain_id", "topic0")
        .agg(F.sum("n").cast("bigint").alias("log_count"), F.sum("a").cast("bigint").alias("address_count"))
    )
    return seen.join(declared, "topic0", "left").select(
        "chain_id", "topic0", "log_count", "address_count", F.coalesce("declared", F.lit(False)).alias("declared")
    )


def index_status(blocks: DataFrame, heads: DataFrame) -> DataFrame:
    """Per chain: last indexed block, sealed boundary, chain tip and lag in blocks."""
    last = blocks.groupBy("chain_id").agg(F.max("block_number").alias("last_block"))
    polls = heads.groupBy("chain_id").agg(F.max("tip_block").alias("tip"), F.max("finalized_block").alias("fin"))
    j = last.join(polls, "chain_id", "full_outer")
    sealed = F.when(F.col("last_block").isNotNull() & F.col("fin").isNotNull(), F.least("last_block", "fin"))
    return j.select(
        "chain_id", "last_block", sealed.alias("sealed_through"), "tip",
        (F.col("tip") - F.col("last_block")).alias("lag_blocks"),
    )


def late_log_report(canonical: DataFrame) -> DataFrame:
    """How long after its block each canonical log was fetched, in four buckets per chain."""
    delay = F.unix_micros("first_fetched_at") / 1e6 - F.col("block_timestamp")
    bucket = (
        F.when(F.col("delay") < 60, "lt_1m").when(F.col("delay") < 3600, "1m_1h")
        .when(F.col("delay") < 86400, "1h_1d").otherwise("ge_1d")
    )
    return (
        canonical.withColumn("delay", delay).withColumn("bucket", bucket)
        .groupBy("chain_id", "bucket")
        .agg(F.count(F.lit(1)).alias("logs"), F.max("delay").alias("max_delay_seconds"))
    )


def header_link_audit(blocks: DataFrame) -> DataFrame:
    """Whether stored headers chain together where consecutive blocks are both present."""
    h = canonical_headers(blocks)
    prev = h.select("chain_id", (F.col("block_number") + 1).alias("block_number"), F.col("block_hash").alias("prev_hash"))
    pairs = h.join(prev, ["chain_id", "block_number"], "left")
    return pairs.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("headers"),
        F.count("prev_hash").alias("pairs_checked"),
        F.count(F.when(F.col("prev_hash").isNotNull() & (F.col("parent_hash") != F.col("prev_hash")), 1)).alias("broken_links"),
    )


def log_quality_report(
    logs: DataFrame, blocks: DataFrame, canonical: DataFrame, quarantine: DataFrame, events: DataFrame
) -> DataFrame:
    """Per chain: what the feed held and what the index did with it."""
    flagged = flag_canonical(logs, blocks)
    upper = (
        (F.col("address") != F.lower("address")) | (F.col("data") != F.lower("data"))
        | F.exists("topics", lambda t: t != F.lower(t))
    )
    raw = logs.withColumn("_mixed", upper).groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count(F.when(F.col("_mixed"), 1)).alias("mixed_case_rows")
    )
    distinct_rows = logs.distinct().groupBy("chain_id").agg(F.count(F.lit(1)).alias("_distinct"))
    orphans = flagged.groupBy("chain_id").agg(F.count(F.when(~F.col("canonical"), 1)).alias("orphaned_rows"))
    canon = canonical.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("canonical_logs"),
        F.count(F.when(F.unix_micros("first_fetched_at") >= (F.col("block_timestamp") + 86400) * 1_000_000, 1)).alias("late_logs"),
    )
    q = quarantine.groupBy("chain_id").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    acc = events.groupBy("chain_id").agg(F.count(F.lit(1)).alias("accepted_logs"))
    j = reduce(lambda a, b: a.join(b, "chain_id", "left"), [raw, distinct_rows, orphans, canon, q, acc])

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "chain_id", z("input_rows").alias("input_rows"),
        (z("input_rows") - z("_distinct")).alias("exact_repeats"),
        z("orphaned_rows").alias("orphaned_rows"), z("canonical_logs").alias("canonical_logs"),
        z("mixed_case_rows").alias("mixed_case_rows"), z("late_logs").alias("late_logs"),
        z("quarantined_rows").alias("quarantined_rows"), z("accepted_logs").alias("accepted_logs"),
    )


# ---------------------------------------------------------------------------- incremental merge
def median_fetch_time(logs: DataFrame):
    """Median fetch time of the feed (a sketch; any cutoff yields the same merged tables)."""
    row = logs.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5, 100_000).alias("m")).first()
    return None if row is None or row.m is None else row.m


def incremental_ingest_merge(spark: SparkSession, feed: Feed, out: str, cutoff_micros: int | None = None) -> DataFrame:
    """Ingest the feed in two deliveries split at a fetch time, merging the second into the first.

    The second delivery is merged by log identity (chain, block hash, log index):
    new events are inserted, repeats change nothing, vaults first created in it
    join the registry, and their earlier logs from the first delivery are routed
    and written then. Rejected rows are appended to the quarantine.
    """
    from chainfold.streaming.indexer import StreamIndexer

    cutoff = cutoff_micros if cutoff_micros is not None else median_fetch_time(feed.logs)
    fetched = F.unix_micros("fetched_at")
    first = feed.logs.where(fetched < F.lit(cutoff)) if cutoff is not None else feed.logs.limit(0)
    second = feed.logs.where(fetched >= F.lit(cutoff)) if cutoff is not None else feed.logs
    indexer = StreamIndexer(spark, feed, out)
    indexer.process(first, 0)
    indexer.process(second, 1)
    return table_summary(spark, indexer.events(), indexer.catalogue)


def reorg_report(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per chain and block: logs fetched under a hash the stored header does not hold.

    Counts distinct orphaned logs (by hash and log index), the foreign hashes seen,
    retraction rows, and the fetch-time span, so reorganised ranges can be audited.
    Blocks whose only non-canonical rows are retractions of canonical logs appear too.
    """
    flagged = flag_canonical(logs, blocks).where(~F.col("canonical"))
    return flagged.groupBy("chain_id", "block_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("block_hash", "log_index").alias("orphaned_logs"),
        F.count_distinct("block_hash").alias("foreign_hashes"),
        F.count(F.when(F.col("removed"), 1)).alias("retractions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
