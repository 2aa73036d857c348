"""The raw inputs of the index, read from a folder of Parquet tables.

``chain_logs`` is the log feed as fetched (dirty: repeats, reorganised copies,
mixed-case hex, late rows). ``chain_blocks`` holds canonical headers,
``chain_heads`` head polls, ``watched_contracts`` the manifest and
``event_signatures`` the ABI catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("chain_logs", "chain_blocks", "chain_heads", "watched_contracts", "event_signatures")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feed:
    """The five input tables of one index run."""

    logs: DataFrame
    blocks: DataFrame
    heads: DataFrame
    contracts: DataFrame
    signatures: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "Feed":
        return cls(*(read_table(spark, root, name) for name in FEED_TABLES))

    def with_logs(self, logs: DataFrame) -> "Feed":
        return Feed(logs, self.blocks, self.heads, self.contracts, self.signatures)
