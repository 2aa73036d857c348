"""An index that takes up a contract later holds what one that knew it from the start does."""

from __future__ import annotations

import pytest

from chainfold.plans.index import open_index
from chainfold.plans.new_contracts import add_contract, extend_index
from chainfold.sources.feed import Feed
from chainfold.sources.store import new_run_dir

from .conftest import data_dir


def contents(df) -> list:
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("alias", ["settlement_receiver_2", "vault_factory"])
def test_contract_added_later(spark, alias):
    root = data_dir("odd")
    feed, out, whole = Feed.from_dir(spark, root), new_run_dir(spark, "extended"), open_index(spark, root)
    counts = extend_index(spark, feed, out, alias).collect()
    late = {alias, "liquidity_vault"} if alias == "vault_factory" else {alias}
    assert sum(r.rows_added for r in counts) > 0 and sum(r.rows_before for r in counts) > 0
    assert all((r.rows_before if r.table_name.split("__")[0] in late else r.rows_added) == 0 for r in counts)
    want = {part: contents(spark.read.parquet(f"{whole.path}/{part}")) for part in ("events", "quarantine", "registry")}
    assert {part: contents(spark.read.parquet(f"{out}/{part}")) for part in want} == want
    add_contract(spark, feed, out, alias)
    assert {part: contents(spark.read.parquet(f"{out}/{part}")) for part in want} == want
