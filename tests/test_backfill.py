"""Backfill by block windows: every window reads its own rows, and a restart only the open ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainfold import jobs
from chainfold.plans.ingest_jobs import backfill_by_block_windows
from chainfold.sources.feed import Feed
from chainfold.sources.store import new_run_dir

from .conftest import data_dir


def test_windows_are_laid_out_once_and_resumed(spark):
    root = data_dir("odd")
    feed = Feed.from_dir(spark, root)
    out = new_run_dir(spark, "backfill-windows")
    backfill_by_block_windows(spark, feed, out, stop_after_commits=2)
    done = {tuple(r) for r in spark.read.parquet(f"{out}/progress").collect()}
    assert len(done) == 2
    first = set(os.listdir(f"{out}/windows".removeprefix("file:")))
    resumed = backfill_by_block_windows(spark, feed, out)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, jobs.ingest_event_tables(spark, root).collect()))
    (second,) = set(os.listdir(f"{out}/windows".removeprefix("file:"))) - first
    rows = spark.read.parquet(f"{out}/windows/{second}")
    assert not done & {tuple(r) for r in rows.select("chain", "window").distinct().collect()}
    spans = rows.groupBy("chain", "window").agg((F.max("block_number") - F.min("block_number")).alias("span"))
    assert spans.where("span >= 4000").count() == 0
