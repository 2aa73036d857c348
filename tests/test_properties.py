"""Results ignore input row order and partitioning; lookups reach the scan as filters."""

from __future__ import annotations

from chainfold import jobs
from chainfold.plans import views as V
from chainfold.plans.crosschain import union_deployments
from chainfold.plans.index import lazy_index, open_index
from chainfold.sources.feed import Feed

from .conftest import data_dir


def as_set(df):
    return sorted(map(str, (tuple(sorted(r.asDict().items())) for r in df.collect())))


def test_decode_ignores_row_order_and_partitioning(spark):
    root = data_dir("odd")
    feed = Feed.from_dir(spark, root)
    shuffled = feed.with_logs(feed.logs.repartition(13).sortWithinPartitions("fetched_at", ascending=False))
    shuffled = Feed(shuffled.logs, feed.blocks.repartition(5), feed.heads, feed.contracts, feed.signatures)
    a = lazy_index(spark, feed).tables.events.selectExpr("table_name", "chain_id", "block_number", "log_index",
                                                          "to_json(params) AS p")
    b = lazy_index(spark, shuffled).tables.events.selectExpr("table_name", "chain_id", "block_number", "log_index",
                                                              "to_json(params) AS p")
    assert as_set(a) == as_set(b)


def test_position_lookup_is_pushed_to_the_scan(spark):
    df = jobs.entity_by_id(spark, data_dir("sf0.001"), "000006001800-000002")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(block_number), IsNotNull(log_index), EqualTo(block_number,6001800)" in plan


def test_union_deployments_tags_and_pads(spark):
    t = open_index(spark, data_dir("sf0.001")).tables
    vaults = V.vaults(t)
    older = vaults.drop("paused", "updated_at_timestamp")
    stacked = union_deployments({"current": vaults, "previous": older})
    rows = stacked.collect()
    assert len(rows) == 2 * vaults.count()
    assert {r.deployment for r in rows} == {"current", "previous"}
    assert all(r.paused is None for r in rows if r.deployment == "previous")


def test_views_never_gather_into_one_partition(spark):
    root = data_dir("sf0.001")
    for name in ("vaults", "fills", "settlements", "intents", "fee_snapshots", "protocol_state", "list_vaults",
                 "holder_balances", "merge_cross_chain", "fee_tier_durations", "topic_coverage"):
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, name
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
