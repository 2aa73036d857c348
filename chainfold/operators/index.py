"""The index job on DataFrames: which logs belong to which contract, and what they say.

Flow, all lazy until a sink runs:

1. ``flag_canonical``: lower-case the feed and mark rows whose block hash is the
   stored header's and that were not retracted.
2. ``discover_vaults``: decode the factory's accepted creation logs and keep the
   earliest creation of each child per chain (the vault registry).
3. ``classify``: every row of a watched address (fixed contract or registered
   vault) gets its alias, ABI, event and the first rejection reason, if any.
4. ``accepted_events``: rows without a reason, one per log, decoded into a
   `params` map and named `alias__event_name`.

The manifest and catalogue are broadcast (configuration, bounded by the ABIs).
The registry grows with the number of vaults, never with the log count; its join
is left to adaptive execution, which broadcasts it when small and otherwise
shuffles with skew splitting for hot addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.columns import seq
from chainfold.operators.decode import decode_params, malformed, with_words
from chainfold.operators.logs import LOG_COLUMNS, canonical_logs, flag_canonical, lower_hex, mark_canonical
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import Feed

REASONS = ("ORPHANED", "BEFORE_START", "UNKNOWN_EVENT", "MALFORMED")
EVENT_COLUMNS = (
    "table_name", "chain_id", "block_number", "block_hash", "block_timestamp", "log_index",
    "transaction_hash", "address", "alias", "event_name", "params",
)
RAW_COLUMNS = (
    "chain_id", "block_number", "block_hash", "log_index", "transaction_hash", "address",
    "topics", "data", "removed", "fetched_at",
)


def _topic0() -> F.Column:
    return F.get(F.col("topics"), 0)


def attach_layout(df: DataFrame, layouts: DataFrame, child_events: bool = False) -> DataFrame:
    """Left-join each row to its event layout by (abi_name, topic 0).

    With `child_events`, rows of template children only match events the
    template allows.
    """
    lay = layouts.withColumnRenamed("abi_name", "_abi").withColumnRenamed("topic0", "_t0")
    cond = (F.col("abi_name") == F.col("_abi")) & (_topic0() == F.col("_t0"))
    if child_events:
        cond = cond & (F.col("child_events").isNull() | F.array_contains(F.col("child_events"), F.col("event_name")))
    return df.join(lay, cond, "left").drop("_abi", "_t0")


def filter_contract_logs(canonical: DataFrame, fixed: DataFrame) -> DataFrame:
    """Canonical logs of fixed contracts from their start block on, tagged with the alias."""
    return canonical.join(fixed, ["chain_id", "address"]).where(
        F.col("block_number") >= F.col("start_block")
    )


def _factory_creations(flagged: DataFrame, cat: Catalogue, spark: SparkSession) -> DataFrame:
    """Accepted factory creation logs, decoded, joined to their template.

    `flagged` may be the whole feed or only the factories' rows (see `factory_rows`).
    """
    templates = cat.templates_frame(spark).select(
        "chain_id",
        F.col("alias").alias("child_alias"),
        F.col("abi_name").alias("child_abi"),
        F.col("factory_alias").alias("alias"),
        "factory_event",
        "child_param",
        "child_events",
    )
    fixed = cat.fixed_frame(spark)
    rows = (
        flagged.where("canonical")
        .join(fixed, ["chain_id", "address"])
        .where(F.col("block_number") >= F.col("start_block"))
        .join(templates, ["chain_id", "alias"])
    )
    rows = attach_layout(rows, cat.layouts_frame(spark)).where(F.col("event_name") == F.col("factory_event"))
    rows = with_words(rows)
    rows = rows.where(~malformed(rows))
    return decode_params(rows).withColumn("vault", F.lower(F.col("params")[F.col("child_param")]))


def discover_vaults(flagged: DataFrame, cat: Catalogue, spark: SparkSession) -> DataFrame:
    """Vault registry: one row per (chain_id, vault) at its earliest accepted creation log."""
    created = _factory_creations(flagged, cat, spark)
    first = F.min_by(
        F.struct("block_number", "log_index", "transaction_hash"), seq()
    )
    return (
        created.where(F.col("vault").isNotNull())
        .groupBy("chain_id", "vault", "child_alias", "child_abi", "child_events")
        .agg(first.alias("c"))
        .select(
            "chain_id",
            "vault",
            F.col("c.block_number").alias("created_block"),
            F.col("c.log_index").alias("created_log_index"),
            F.col("c.transaction_hash").alias("created_tx_hash"),
            F.col("child_alias").alias("alias"),
            F.col("child_abi").alias("abi_name"),
            "child_events",
        )
    )


def factory_rows(logs: DataFrame, blocks: DataFrame, cat: Catalogue, spark: SparkSession) -> DataFrame:
    """Feed rows of factory contracts only, lower-cased and flagged canonical.

    The manifest is broadcast, so the feed is narrowed before the header join and
    vault discovery costs a scan, not a shuffle of the whole feed.
    """
    factories = {t[3] for t in cat.templates}
    fixed = cat.fixed_frame(spark).where(F.col("alias").isin(*factories)).select("chain_id", "address")
    narrowed = lower_hex(logs).join(F.broadcast(fixed), ["chain_id", "address"], "left_semi")
    return mark_canonical(narrowed, blocks)


def watch_list(registry: DataFrame, cat: Catalogue, spark: SparkSession) -> DataFrame:
    """Every watched (chain_id, address): fixed contracts and registered vaults, with start block."""
    fixed = cat.fixed_frame(spark).select(
        "chain_id", "address", "alias", "abi_name", "start_block",
        F.lit(None).cast("array<string>").alias("child_events"),
    )
    vaults = registry.select(
        "chain_id", F.col("vault").alias("address"), "alias", "abi_name",
        F.col("created_block").alias("start_block"), "child_events",
    )
    return fixed.unionByName(vaults)


def classify(flagged: DataFrame, watch: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows of watched addresses with their layout and the first rejection reason (NULL = accepted).

    `flagged` carries `canonical` (see `mark_canonical`).
    """
    return _classify_joined(flagged.join(watch, ["chain_id", "address"]), layouts)


def _classify_joined(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    rows = attach_layout(rows, layouts, child_events=True)
    rows = with_words(rows)
    reason = (
        F.when(~F.col("canonical"), F.lit("ORPHANED"))
        .when(F.col("block_number") < F.col("start_block"), F.lit("BEFORE_START"))
        .when((F.size("topics") == 0) | F.col("event_name").isNull(), F.lit("UNKNOWN_EVENT"))
        .when(malformed(rows), F.lit("MALFORMED"))
    )
    return rows.withColumn("reason", reason)


NARROW_COLUMNS = (
    "chain_id", "block_number", "block_hash", "log_index", "transaction_hash", "address", "topics", "data",
    "block_timestamp", "alias", "abi_name", "event_name", "reason",
)


def narrow(classified: DataFrame) -> DataFrame:
    """Classified rows without decode layouts or word arrays: what is worth materialising."""
    raw = [c for c in classified.columns if c.startswith("raw_")]
    return classified.select(*raw, *NARROW_COLUMNS)


def accepted_events(classified: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Decoded events, one per accepted log: the `decode_event_logs` rows with envelope.

    `classified` may be narrowed (see `narrow`); layouts are then re-attached from
    the broadcast catalogue by (abi_name, event_name) for the accepted rows only.
    """
    accepted = classified.where(F.col("reason").isNull()).dropDuplicates(
        ["chain_id", "block_number", "block_hash", "log_index"]
    )
    if "param_names" not in accepted.columns:
        lay = layouts.drop("topic0").withColumnRenamed("abi_name", "_abi").withColumnRenamed("event_name", "_ev")
        accepted = accepted.join(
            lay, (F.col("abi_name") == F.col("_abi")) & (F.col("event_name") == F.col("_ev"))
        ).drop("_abi", "_ev")
    decoded = decode_params(accepted)
    return decoded.select(
        F.concat("alias", F.lit("__"), "event_snake").alias("table_name"),
        *[c for c in EVENT_COLUMNS if c not in ("table_name",)],
    )


@dataclass
class IndexRun:
    """Lazy frames of one index build over a feed."""

    feed: Feed
    catalogue: Catalogue
    spark: SparkSession

    @classmethod
    def of(cls, spark: SparkSession, feed: Feed) -> "IndexRun":
        return cls(feed, Catalogue.load(feed.contracts, feed.signatures), spark)

    def raw(self) -> DataFrame:
        """Feed rows with their original values kept as `raw_*` columns, hex lower-cased."""
        return lower_hex(
            self.feed.logs.select(*[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS], *RAW_COLUMNS)
        )

    def flagged(self) -> DataFrame:
        return mark_canonical(self.raw(), self.feed.blocks)

    def canonical(self) -> DataFrame:
        return canonical_logs(self.feed.logs, self.feed.blocks)

    def registry(self, flagged: DataFrame | None = None) -> DataFrame:
        if flagged is None:
            flagged = factory_rows(self.feed.logs, self.feed.blocks, self.catalogue, self.spark)
        return discover_vaults(flagged, self.catalogue, self.spark)

    def watched(self, registry: DataFrame | None = None) -> DataFrame:
        """Rows of watched addresses, flagged canonical; the watch join runs before the header join."""
        registry = registry if registry is not None else self.registry()
        watch = watch_list(registry, self.catalogue, self.spark)
        return mark_canonical(self.raw().join(watch, ["chain_id", "address"]), self.feed.blocks)

    def classified(self, registry: DataFrame | None = None, watched: DataFrame | None = None) -> DataFrame:
        """Watched rows (all, or those given) with the first reason to reject them."""
        watched = watched if watched is not None else self.watched(registry)
        return _classify_joined(watched, self.catalogue.layouts_frame(self.spark))

    def quarantine(self, classified: DataFrame | None = None) -> DataFrame:
        classified = classified if classified is not None else self.classified()
        return classified.where(F.col("reason").isNotNull()).select(
            *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS], "reason"
        )

    def events(self, classified: DataFrame | None = None) -> DataFrame:
        classified = classified if classified is not None else self.classified()
        return accepted_events(classified, self.catalogue.layouts_frame(self.spark))


def route_vault_logs(canonical: DataFrame, registry: DataFrame, layouts: DataFrame) -> DataFrame:
    """Canonical logs of registered vaults from their creation block on, limited to allowed events."""
    rows = canonical.join(
        registry.select("chain_id", F.col("vault").alias("address"), "created_block", "abi_name", "child_events"),
        ["chain_id", "address"],
    ).where(F.col("block_number") >= F.col("created_block"))
    rows = attach_layout(rows, layouts, child_events=True)
    return rows.where(F.col("event_name").isNotNull())


__all__ = [
    "IndexRun", "LOG_COLUMNS", "REASONS", "factory_rows", "flag_canonical", "accepted_events", "attach_layout", "classify",
    "discover_vaults", "filter_contract_logs", "lower_hex", "route_vault_logs", "watch_list",
]
