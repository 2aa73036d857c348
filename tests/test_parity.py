"""Parity with a copy kept elsewhere: planted differences are found, and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainfold import jobs
from chainfold.plans.audits import parity_with_copy

from .conftest import data_dir


@pytest.mark.parametrize("slices", [1, 50, 4096])
def test_planted_differences_are_found(spark, slices):
    rows = [(1, f"k{i}", i if i % 7 else None, "x" if i % 5 else None) for i in range(500)]
    ours = spark.createDataFrame(rows, "chain_id long, id string, a long, b string")
    other = [r for r in rows if r[1] != "k3"] + [(2, "k3", 3, "x"), rows[8]]  # one missing, one added, one twice
    other = [(c, k, "12" if k == "k11" else a, b) for c, k, a, b in other]
    other = [(c, k, b, a) if k == "k35" else (c, k, a, b) for c, k, a, b in other]  # both null: no difference
    other = [(c, k, None, "6") if k == "k6" else (c, k, None if a is None else str(a), b) for c, k, a, b in other]
    copy = spark.createDataFrame(other, "chain_id string, id string, a string, b string")
    found = {(r.chain_id, r.id, r.side, r.column): (r.actual, r.expected) for r in parity_with_copy(ours, copy, ["chain_id", "id"], slices).collect()}
    missing = {(1, "k3", "ACTUAL_ONLY", c): (v, None) for c, v in (("a", "3"), ("b", "x"), ("copies", "1"))}
    added = {(2, "k3", "EXPECTED_ONLY", c): (None, v) for c, v in (("a", "3"), ("b", "x"), ("copies", "1"))}
    changed = {
        (1, "k11", "BOTH", "a"): ("11", "12"), (1, "k8", "BOTH", "copies"): ("1", "2"),
        (1, "k6", "BOTH", "a"): ("6", None), (1, "k6", "BOTH", "b"): ("x", "6"),
    }
    assert found == missing | added | changed


def test_an_equal_copy_has_no_differences(spark):
    root = data_dir("odd")
    for entity in ("vaults", "intents", "protocol_state"):
        copy = getattr(jobs, entity)(spark, root)
        assert jobs.check_parity(spark, root, copy.select(*(F.col(c).cast("string") for c in copy.columns)), entity).count() == 0
    assert jobs.check_ledger_parity(spark, root).count() == 0
