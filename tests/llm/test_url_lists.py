"""URL lists against a plain search, on made-up listings and captures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chainfold.llm.url_lists import listed_at_fetch

CAPTURES, ENTRIES = "id long, url string, fetched_at timestamp", "domain string, dated timestamp, listed boolean"


def test_verdicts_equal_a_plain_search_and_names_may_clash(spark):
    rnd = random.Random(9)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "d.example", "example", "other.test"]
    start = datetime(2026, 1, 1)
    entries = [(rnd.choice(hosts), start + timedelta(days=rnd.randint(0, 30)), rnd.random() < 0.6) for _ in range(60)]
    captures = [(i, f"https://{rnd.choice(hosts)}/page", start + timedelta(days=rnd.randint(-2, 33), hours=12)) for i in range(300)]
    want = {}
    for i, url, time in captures:
        labels = url.split("/")[2].split(".")
        for domain in (".".join(labels[k:]) for k in range(len(labels))):
            past = [(dated, listed) for d, dated, listed in entries if d == domain and dated <= time]
            if past and max(past)[1]:
                want[i] = domain
                break
    table = spark.createDataFrame(captures, CAPTURES).withColumns({c: F.lit("x") for c in ("listings", "domain", "time", "capture", "Host")})
    found = listed_at_fetch(table, spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(found) == len(captures) and {r.id: r.listed_domain for r in found if r.blocked} == want and want
    assert all((r.listings, r.domain, r.time, r.capture) == ("x", "x", "x", "x") for r in found)


def test_empty_tables(spark):
    assert listed_at_fetch(spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)).count() == 0
