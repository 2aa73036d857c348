"""Work that needs Python on the executors is done once, and small tables need none."""

from __future__ import annotations

from chainfold.operators.index import IndexRun
from chainfold.sources.feed import Feed
from chainfold.sources.values import small_table

from .conftest import data_dir


def test_finding_vaults_converts_words_once(spark, capsys):
    IndexRun.of(spark, Feed.from_dir(spark, data_dir("odd"))).registry().explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Scan ExistingRDD" not in plan


def test_small_tables_keep_values_and_types(spark, tmp_path, capsys):
    schema = "a bigint, b array<string>, c map<string,string>"
    rows = [(1, ["x", None], None), (None, [], None)]
    table = small_table(spark, rows, schema)
    table.explain()
    assert "LocalTableScan" in capsys.readouterr().out
    assert [tuple(r) for r in table.collect()] == rows
    small_table(spark, [], schema).write.parquet(f"{tmp_path}/empty")
    assert spark.read.parquet(f"{tmp_path}/empty").schema == table.schema
