"""The queue of open intents, kept by running streams, against the batch views."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainfold import jobs
from chainfold.sources.feed import Feed
from chainfold.sources.store import new_run_dir
from chainfold.streaming.open_intents import OPEN_INTENTS, OpenIntentsFollower

from .conftest import data_dir


def expected(spark, root):
    """Intents without a fill or settlement on their destination chain, by the batch views."""
    intents = jobs.intents(spark, root).withColumn("source_chain_id", F.col("chain_id"))
    merged = jobs.merge_cross_chain(spark, root).where("fast_status = 'PENDING' and canonical_status = 'PENDING'")
    names = [c.split()[0] for c in OPEN_INTENTS.split(", ")]
    return intents.join(merged.select("source_chain_id", "id"), ["source_chain_id", "id"], "left_semi").select(*names)


def rows(df):
    return sorted(map(str, df.collect()))


def test_running_streams_take_up_deliveries_and_survive_a_stop(spark):
    root = data_dir("odd")
    feed = Feed.from_dir(spark, root)
    out = new_run_dir(spark, "follow")
    # made-up deliveries: the hash deals the logs, so that fills also come before their intents
    part = F.pmod(F.xxhash64("transaction_hash", "log_index"), F.lit(3))

    def deliver(number: int) -> None:
        feed.logs.where(part == number).coalesce(1).write.mode("append").parquet(f"{out}/landing")

    deliver(0)
    follower = OpenIntentsFollower(spark, feed, f"{out}/landing", out).start("1 second")
    first = rows(follower.catch_up())
    follower.stop()
    deliver(1)
    follower = OpenIntentsFollower(spark, feed, f"{out}/landing", out).start("1 second")
    follower.catch_up()
    deliver(2)
    assert all(q.isActive for q in follower.running)
    last = rows(follower.catch_up())
    follower.stop()
    assert last == rows(expected(spark, root))
    assert first and set(first) - set(last), "intents leave the table"
