"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from chainfold import jobs
from chainfold.plans.sql import REFERENCE, reference_sql

from .conftest import data_dir

TABLES = ("chain_logs", "chain_blocks", "chain_heads", "watched_contracts", "event_signatures")


def norm(v):
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1e6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(root: str, sql: str, cols: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return sorted((tuple(norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, scale, query):
    root = data_dir(scale)
    df = getattr(jobs, query)(spark, root)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    want = duck(root, reference_sql(REFERENCE[query]), df.columns)
    assert got == want
