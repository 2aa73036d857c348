"""Daily sealing and the change feed against the plain model, run again for every day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from chainfold import jobs
from chainfold.plans.increments import publish_intent_changes, published_intents, seal_daily_increments
from chainfold.plans.index import open_index
from chainfold.sources.store import new_run_dir

from .conftest import data_dir
from .model import Model, load


@pytest.fixture(scope="module")
def days():
    """What the model finds at the end of every date: its events and the finalized blocks."""
    model = Model(data_dir("odd"))
    logs, heads = model.logs, load(data_dir("odd"), "chain_heads")
    out = {}
    for day in sorted({r["fetched_at"].date() for r in logs}):
        model.logs = [r for r in logs if r["fetched_at"].date() <= day]
        model._run()
        final = defaultdict(lambda: None)
        for h in heads:
            if h["polled_at"].date() <= day and h["finalized_block"] is not None:
                final[h["chain_id"]] = max(h["finalized_block"], final[h["chain_id"]] or 0)
        out[day] = model.events, final
    return out, sorted({c["chain_id"] for c in model.contracts})


def place(e: dict) -> tuple:
    return e["chain_id"], e["block_number"], e["log_index"]


def test_every_day_seals_what_is_new_and_nothing_twice(spark, days):
    per_day, chains = days
    want, sealed, previous = {}, {}, defaultdict(lambda: None)
    for day, (events, final) in per_day.items():
        for c in chains:
            mine = [e for e in events if e["chain_id"] == c]
            new = [e for e in mine if final[c] is not None and e["block_number"] <= final[c] and place(e) not in sealed]
            late = sum(previous[c] is not None and e["block_number"] <= previous[c] for e in new)
            sealed |= {place(e): day for e in new}
            want[c, day] = final[c], len(new), late, sum(place(e) not in sealed for e in mine)
            previous[c] = final[c]
    index = open_index(spark, data_dir("odd"))
    out = new_run_dir(spark, "sealed")
    seal_daily_increments(spark, index.tables, index.feed, out, until="2026-02-10")
    written = {r.file for r in spark.read.parquet(f"{out}/sealed").selectExpr("input_file_name() file").collect()}
    for _ in range(2):  # the second time there is nothing left to do
        runs = seal_daily_increments(spark, index.tables, index.feed, out)
        assert {(r.chain_id, r.run_date): (r.sealed_through, r.sealed_rows, r.late_rows, r.hot_rows) for r in runs.collect()} == want
    tier = spark.read.parquet(f"{out}/sealed").selectExpr("*", "input_file_name() file").collect()
    assert {(r.chain_id, r.block_number, r.log_index): r.run_date for r in tier} == sealed and len(tier) == len(sealed)
    assert written <= {r.file for r in tier}, "sealed files stay as they are"
    last = max(per_day)
    hot = {(r.chain_id, r.block_number, r.log_index) for r in spark.read.parquet(f"{out}/hot/run_date={last}").collect()}
    assert hot == {place(e) for e in per_day[last][0]} - sealed.keys()


def states(events: list[dict]) -> dict:
    """Every intent with its first fill and settlement on the chain it names."""
    first: dict = {}
    for e in events:  # in chain order
        alias, _, kind = e["table_name"].partition("__")
        if kind == "fast_filled" or (alias.startswith("settlement_receiver") and kind in ("lp_reimbursed", "recipient_paid_by_fallback", "held_for_vault")):
            first.setdefault((kind == "fast_filled", e["chain_id"], e["params"]["intentId"]), f"{e['transaction_hash']}-{e['log_index']}")
    out = {}
    for e in events:
        if e["table_name"] == "intent_router__intent_created":
            there = int(e["params"]["destinationChainId"]), e["params"]["intentId"]
            out[e["chain_id"], e["params"]["intentId"]] = first.get((True, *there)), first.get((False, *there))
    return out


def test_changes_of_every_day(spark, days):
    want, before = {}, {}
    for day, (events, _) in days[0].items():
        now = states(events)
        for key, state in now.items():
            if before.get(key) != state:
                want[day, *key] = ("CHANGED" if key in before else "NEW", *state)
        before = now
    root = data_dir("odd")
    index = open_index(spark, root)
    out = new_run_dir(spark, "changes")
    publish_intent_changes(spark, index.tables, index.feed, out, until=dt.date(2026, 2, 12))
    for _ in range(2):
        rows = publish_intent_changes(spark, index.tables, index.feed, out).collect()
        assert {(r.delivery_date, r.source_chain_id, r.id): (r.change, r.fill, r.settlement) for r in rows} == want and len(rows) == len(want)
    merged = jobs.merge_cross_chain(spark, root)
    assert sorted(map(str, published_intents(spark, out).select(*merged.columns).collect())) == sorted(map(str, merged.collect()))
    assert any(change == "CHANGED" for change, *_ in want.values())
