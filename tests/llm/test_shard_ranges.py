"""Shards follow text dimensions by their whole values."""

from __future__ import annotations

import random
from collections import defaultdict

from chainfold.llm.sharding import BITS, hilbert_shards, text_edges
from chainfold.sources.store import new_run_dir


def test_edges_split_rows_evenly_whatever_values_begin_with(spark):
    rnd = random.Random(3)
    values = [f"https://a-long-common-beginning.example/{rnd.randrange(900):04}" for _ in range(6_000)] + ["zé", "", None] * 40
    edges = text_edges(spark.createDataFrame([(v,) for v in values], "host string").repartition(5), new_run_dir(spark, "values"))
    cells = defaultdict(int)
    for v in values:
        if v is not None:
            cells[sum(e <= v for e in edges)] += 1
    assert len(edges) >= (1 << BITS) - 4 and max(cells.values()) <= 2 * len(values) / (1 << BITS)


def test_a_value_with_most_rows_keeps_one_cell(spark):
    values = ["m"] * 900 + [f"{c}{i}" for c in "az" for i in range(50)]
    edges = text_edges(spark.createDataFrame([(v,) for v in values], "host string"), new_run_dir(spark, "values"))
    assert sum(e == "m" for e in edges) <= 1 and any(e > "m" for e in edges)
    assert text_edges(spark.createDataFrame([(None,)], "host string"), new_run_dir(spark, "values")) == []


def test_files_can_be_pruned_by_hosts_that_begin_alike(spark):
    rows = [(i, "text", f"source_host_{i % 16:02}") for i in range(1_600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    hosts = defaultdict(set)
    for r in hilbert_shards(docs, 16, ["source"]).collect():
        hosts[r.shard].add(r.source)
    assert len(hosts) == 16 and all(len(h) == 1 for h in hosts.values())
