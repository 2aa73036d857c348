"""Validating the raw log feed against canonical headers.

A fetched log is canonical when the stored header of its block has the same
hash and the provider did not retract it. Copies of one log (re-deliveries,
re-fetches) collapse to one row keyed by (chain_id, block_hash, log_index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = (
    "chain_id", "block_number", "block_hash", "log_index", "transaction_hash",
    "transaction_index", "address", "topics", "data",
)


def lower_hex(logs: DataFrame) -> DataFrame:
    """Lower-case every hex field of the feed; other columns pass through."""
    return logs.withColumns(
        {
            "block_hash": F.lower("block_hash"),
            "transaction_hash": F.lower("transaction_hash"),
            "address": F.lower("address"),
            "topics": F.transform("topics", F.lower),
            "data": F.lower("data"),
        }
    )


def canonical_headers(blocks: DataFrame) -> DataFrame:
    """One header per (chain_id, block_number), hash lower-cased; stored repeats count once."""
    return (
        blocks.select(
            "chain_id", "block_number", F.lower("block_hash").alias("block_hash"),
            F.lower("parent_hash").alias("parent_hash"), "block_timestamp",
        )
        .groupBy("chain_id", "block_number")
        .agg(
            F.min("block_hash").alias("block_hash"),
            F.min("parent_hash").alias("parent_hash"),
            F.min("block_timestamp").alias("block_timestamp"),
        )
    )


def flag_canonical(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lower-cased feed rows with `has_header`, `canonical` and the header's `block_timestamp` (NULL if orphaned).

    Row count and multiplicity are unchanged, so rejected rows can be reported one
    for one.
    """
    return mark_canonical(lower_hex(logs), blocks)


def mark_canonical(lowered: DataFrame, blocks: DataFrame) -> DataFrame:
    """`flag_canonical` for rows whose hex is already lower-cased."""
    headers = canonical_headers(blocks).select(
        "chain_id", "block_number", F.col("block_hash").alias("_hdr_hash"), "block_timestamp"
    )
    joined = lowered.join(headers, ["chain_id", "block_number"], "left")
    canonical = (F.col("_hdr_hash") == F.col("block_hash")) & ~F.coalesce(F.col("removed"), F.lit(False))
    return joined.withColumns(
        {"has_header": F.col("_hdr_hash").isNotNull(), "canonical": F.coalesce(canonical, F.lit(False))}
    ).withColumn("block_timestamp", F.when(F.col("canonical"), F.col("block_timestamp"))).drop("_hdr_hash")


def canonical_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Canonical logs, one per (chain_id, block_hash, log_index), with block time.

    Copies agree after lower-casing except `fetched_at`; the earliest fetch is kept
    as `first_fetched_at`. The grouping is keyed by block, so it spreads evenly
    however skewed the emitting contracts are, and it reuses the join's partitioning.
    """
    flagged = flag_canonical(logs, blocks).where("canonical")
    keys = ["chain_id", "block_number", "block_hash", "log_index"]
    rest = [c for c in LOG_COLUMNS if c not in keys] + ["block_timestamp"]
    return flagged.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in rest], F.min("fetched_at").alias("first_fetched_at")
    )


def normalize_chain_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The validated feed with the input's columns and `first_fetched_at`."""
    return canonical_logs(logs, blocks).select(*LOG_COLUMNS, "first_fetched_at")
