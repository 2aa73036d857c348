"""Filtering web captures by dated URL lists, as the lists stood when a page was fetched.

List entries say from when a domain is listed or no longer listed. They become validity
intervals, and every capture is joined as of its fetch time: a domain listed later, or taken
off before, does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainfold.sources.store import new_run_dir

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def intervals(entries: DataFrame) -> DataFrame:
    """`domain`, `since`, `until` (exclusive, null: still) of all listings.

    `entries` has `domain`, `dated` and `listed`. Later entries replace earlier ones; of
    entries for one domain and time a listing wins. Entries with nulls are ignored.
    """
    known = entries.dropna(subset=["domain", "dated", "listed"]).select(
        F.lower("domain").alias("domain"), "dated", "listed"
    )
    known = known.groupBy("domain", "dated").agg(F.bool_or("listed").alias("listed"))
    following = F.lead("dated").over(Window.partitionBy("domain").orderBy("dated"))
    return known.withColumn("until", following).where("listed").select("domain", F.col("dated").alias("since"), "until")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written and read back.

    A grouped table keeps its grouping in a join, and Spark then cannot split the rows of a
    popular host or domain on the other side among tasks. A written table has none.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def listed_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (`url`, `fetched_at`) with `host`, `listed_domain` and `blocked`.

    An entry covers its domain and all below it; `listed_domain` is the longest one active
    at the fetch. A null or unreadable URL has no host and, like a capture without a fetch
    time, is not blocked. Repeated rows stay; columns of the added names are replaced.
    """
    host = F.lower(F.rtrim(F.nullif(F.regexp_extract("url", HOST, 1), F.lit("")), F.lit(".")))
    names = [c for c in captures.columns if c.lower() not in ("host", "listed_domain", "blocked")]
    captures = captures.select(F.struct(*names).alias("capture"), host.alias("host"), F.col("fetched_at").alias("time"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.where("host is not null").select("host").distinct().withColumn("domain", F.explode(parents))
    listing = F.struct(F.length("domain").alias("n"), "domain", "since", "until")
    found = hosts.join(stored(intervals(entries), "listings"), "domain")
    by_host = stored(found.groupBy("host").agg(F.collect_set(listing).alias("listings")), "listings-by-host")
    time = F.col("time")
    active = F.filter("listings", lambda x: (x["since"] <= time) & (x["until"].isNull() | (time < x["until"])))
    found = captures.join(by_host, "host", "left").withColumn("listed_domain", F.array_max(active)["domain"])
    return found.select("capture.*", "host", "listed_domain", F.col("listed_domain").isNotNull().alias("blocked"))
