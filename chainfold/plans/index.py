"""Building the event index from a feed folder and serving it to the views.

``open_index`` runs the index job once per input (validate, discover vaults,
route, decode), writes the decoded events to the shared work folder and returns
typed access to them. Later calls in the same application with unchanged inputs
reuse the written store, the way a service indexes once and answers many
queries.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainfold.operators.index import IndexRun, narrow
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import FEED_TABLES, Feed
from chainfold.sources.store import EventTables, fingerprint, new_run_dir, write_events

_LOCK = threading.Lock()
_BUILT: dict[tuple, "Index"] = {}


@dataclass
class Index:
    """A built index: catalogue, typed event tables, registry, quarantine and the feed."""

    spark: SparkSession
    feed: Feed
    catalogue: Catalogue
    tables: EventTables
    path: str
    registry: DataFrame | None = None
    quarantine: DataFrame | None = None

    @property
    def run(self) -> IndexRun:
        return IndexRun(self.feed, self.catalogue, self.spark)

    def vault_registry(self) -> DataFrame:
        return self.registry if self.registry is not None else self.run.registry()

    def rejected(self) -> DataFrame:
        return self.quarantine if self.quarantine is not None else self.run.quarantine()


def build_index(spark: SparkSession, feed: Feed, path: str) -> Index:
    """Run the index job over `feed` and write registry, quarantine and events under `path`.

    The registry is written and read back before classification; the classified
    rows are checkpointed once and feed both the quarantine and the event store.
    """
    run = IndexRun.of(spark, feed)
    run.registry().write.mode("overwrite").parquet(f"{path}/registry")
    registry = spark.read.parquet(f"{path}/registry")
    classified = narrow(run.classified(registry)).checkpoint(eager=True)
    run.quarantine(classified).write.mode("overwrite").parquet(f"{path}/quarantine")
    write_events(run.events(classified), f"{path}/events")
    tables = EventTables.read(spark, f"{path}/events", run.catalogue)
    return Index(spark, feed, run.catalogue, tables, path, registry, spark.read.parquet(f"{path}/quarantine"))


def open_index(spark: SparkSession, root: str) -> Index:
    """The index of the feed folder `root`, built on first use in this application."""
    key = (
        spark.sparkContext.applicationId,
        root.rstrip("/"),
        fingerprint(spark, root, FEED_TABLES),
        spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", ""),
    )
    with _LOCK:
        built = _BUILT.get(key)
        if built is None:
            built = build_index(spark, Feed.from_dir(spark, root), new_run_dir(spark, "index"))
            _BUILT[key] = built
        return built


def lazy_index(spark: SparkSession, feed: Feed) -> Index:
    """An index over a feed without a named store: events are checkpointed once (to the
    session's checkpoint folder), so views over it do not decode again per table."""
    run = IndexRun.of(spark, feed)
    return Index(spark, feed, run.catalogue, EventTables(run.events().checkpoint(eager=True), run.catalogue), "")
