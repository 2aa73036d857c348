"""The stream indexer over deliveries cut from a feed by fetch time, with a stop and restart."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from chainfold import jobs
from chainfold.sources.feed import Feed
from chainfold.sources.store import new_run_dir
from chainfold.streaming.indexer import StreamIndexer, log_stream

from .conftest import data_dir


def rows(df):
    return sorted(map(str, (tuple(sorted(r.asDict().items())) for r in df.collect())))


def test_stream_after_restart_equals_batch(spark):
    root = data_dir("odd")
    feed = Feed.from_dir(spark, root)
    landing = new_run_dir(spark, "deliveries")
    # three deliveries in fetch order, each one file
    feed.logs.repartitionByRange(3, "fetched_at").write.parquet(landing)
    out = new_run_dir(spark, "stream")
    checkpoint = f"{out}/_checkpoint"
    StreamIndexer(spark, feed, out).run(log_stream(spark, landing, feed.logs.schema), checkpoint, stop_after_batches=1)
    indexer = StreamIndexer(spark, feed, out)
    indexer.run(log_stream(spark, landing, feed.logs.schema), checkpoint)
    events = indexer.events().selectExpr("table_name", "chain_id", "block_number", "log_index", "to_json(params) p")
    batch = jobs.decode_event_logs(spark, root).selectExpr(
        "table_name", "chain_id", "block_number", "log_index", "to_json(params) p"
    )
    assert rows(events) == rows(batch)
    assert rows(indexer.vault_balances()) == rows(jobs.vault_flows(spark, root))
    assert rows(indexer.protocol_totals()) == rows(jobs.protocol_state(spark, root))


def test_late_headers_give_the_batch_result(spark):
    """Half of the headers, creations of vaults among them, are stored only after all logs came."""
    root = data_dir("odd")
    feed = Feed.from_dir(spark, root)
    out = new_run_dir(spark, "late-headers")
    early = feed.blocks.where(F.pmod(F.xxhash64("chain_id", "block_number"), F.lit(2)) == 0)
    StreamIndexer(spark, replace(feed, blocks=early), out, refresh_views=True).process(feed.logs, 0)
    indexer = StreamIndexer(spark, feed, out, refresh_views=True)
    indexer.process(feed.logs.limit(0), 1)
    indexer.flush()
    columns = ["table_name", "chain_id", "block_number", "log_index", "to_json(params) p"]
    assert rows(indexer.events().selectExpr(*columns)) == rows(jobs.decode_event_logs(spark, root).selectExpr(*columns))
    assert rows(indexer.quarantine()) == rows(jobs.quarantine_chain_logs(spark, root))
    last = feed.blocks.groupBy("chain_id").agg(F.max("block_number").alias("as_of"))
    assert rows(indexer.advance().drop("refreshes")) == rows(last)
    for name in ("vaults", "intents", "protocol_state"):
        assert rows(indexer.current_view(name)) == rows(getattr(jobs, name)(spark, root)), name
