"""Bringing a further contract into an index that is already in use."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.operators.index import IndexRun, narrow
from chainfold.plans.index import build_index
from chainfold.plans.ingest_jobs import table_summary
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import Feed
from chainfold.sources.store import new_run_dir, write_events

#: What tells the log of a written event or rejected row from others, re-deliveries included.
EVENT_KEY = ("chain_id", "block_number", "log_index")
DELIVERY_KEY = ("chain_id", "block_number", "block_hash", "log_index", "fetched_at")


def _missing(rows: DataFrame, path: str, key: tuple[str, ...]) -> DataFrame:
    """The rows whose `key` is not among those written at `path`."""
    return rows.join(rows.sparkSession.read.parquet(path).select(*key), list(key), "left_anti").select(*rows.columns)


def add_contract(spark: SparkSession, feed: Feed, out: str, alias: str) -> None:
    """Add the history of the manifest's contract `alias` to the index under `out`.

    Only this contract's logs are decoded, with those of the vaults it created if it is a factory.
    Rows written before stay in their files. Logs that the index already holds are left out, so
    that adding a contract again, or after a stopped run, adds only what is missing.
    """
    own = feed.contracts.where((F.col("alias") == alias) | F.col("factory_alias").eqNullSafe(alias))
    run = IndexRun.of(spark, replace(feed, contracts=own))
    registry = _missing(run.registry(), f"{out}/registry", ("chain_id", "vault")).checkpoint()
    classified = narrow(run.classified()).checkpoint()
    rejected = _missing(run.quarantine(classified), f"{out}/quarantine", DELIVERY_KEY)
    rejected.write.mode("append").parquet(f"{out}/quarantine")
    held = spark.read.parquet(f"{out}/events")
    if held.isEmpty():
        write_events(run.events(classified), f"{out}/events")
    else:
        new = _missing(run.events(classified), f"{out}/events", EVENT_KEY)
        new.sortWithinPartitions("table_name", *EVENT_KEY).write.mode("append").partitionBy("table_name").parquet(f"{out}/events")
    registry.write.mode("append").parquet(f"{out}/registry")


def without_contract(feed: Feed, alias: str) -> Feed:
    """The feed as read by an index that does not know `alias`, nor what it creates."""
    known = (F.col("alias") != alias) & ~F.col("factory_alias").eqNullSafe(alias)
    return replace(feed, contracts=feed.contracts.where(known))


def extend_index(spark: SparkSession, feed: Feed, out: str, alias: str) -> DataFrame:
    """Build the index under `out` without `alias`, add it, and count each table's rows of both steps."""
    build_index(spark, without_contract(feed, alias), out)
    catalogue = Catalogue.load(feed.contracts, feed.signatures)

    def counts(column: str) -> DataFrame:
        path = new_run_dir(spark, "counts")
        rows = table_summary(spark, spark.read.parquet(f"{out}/events"), catalogue)
        rows.select("chain_id", "table_name", F.col("row_count").alias(column)).write.parquet(path)
        return spark.read.parquet(path)

    before = counts("rows_before")
    add_contract(spark, feed, out, alias)
    return before.join(counts("rows_after"), ["chain_id", "table_name"]).select(
        "chain_id", "table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    )
