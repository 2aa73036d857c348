"""Incremental indexing of a streaming log feed with ``foreachBatch``.

Each micro-batch of raw feed rows is handled idempotently under its batch id:

1. The rows are checked against the stored headers and land in the bronze table
   (``bronze/batch_id=N``), kept so logs of a vault seen before its creation log can
   be routed once the vault is found. Rows whose block has no header yet wait: they
   join every following batch until it has one.
2. New vault creations are merged into the registry (a new version per batch).
3. The rows with a header, plus earlier ones of vaults newly found or now known to be
   older, are classified; rejected rows go to the quarantine, accepted logs not
   already stored are decoded into the event store (``events/batch_id=N``).
4. Mergeable partial aggregates (vault flows, protocol totals, hourly fills) are
   updated from the new events only, and the vault balance table is upserted
   for the vaults that changed.
5. Optionally, for chains whose last block moved, the ten views are recomputed at that
   block and written with their ``as_of``. The last block is the greatest among the
   headers fetched no later than the logs received so far.
6. A commit marker records the batch. A replayed batch (after a crash) rewrites
   the same folders, and state is always read from the last committed batch,
   so restarts neither lose nor double count.

Every state table is bounded by the number of vaults, chains or hours, never by
the number of logs; only bronze and the event store grow with the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from chainfold.functions.columns import NUM_TYPE, ZERO_ADDRESS, minus, plus, seq, sum0, text_flag
from chainfold.operators.index import RAW_COLUMNS, accepted_events, classify, discover_vaults, watch_list
from chainfold.operators.logs import flag_canonical, lower_hex
from chainfold.plans import views as V
from chainfold.sources.catalogue import Catalogue
from chainfold.sources.feed import Feed
from chainfold.sources.store import EventTables
from chainfold.sources.values import small_table

VAULT_PARTIAL = "chain_id bigint, vault string, dep decimal(38,0), wd decimal(38,0), adv decimal(38,0), " \
    "recv decimal(38,0), clr decimal(38,0), prot decimal(38,0), fees decimal(38,0), fill_count bigint, " \
    "paused_seq bigint, paused_text string, last_block bigint, last_ts bigint"
PROTOCOL_PARTIAL = "chain_id bigint, intents bigint, trades bigint, fills bigint, settles bigint, fallbacks bigint, " \
    "vaults bigint, out_sum decimal(38,0), clr_sum decimal(38,0), min_fill_ts bigint, fee_sum decimal(38,0), " \
    "max_block bigint, max_ts bigint"
HOURLY_PARTIAL = "chain_id bigint, window_start timestamp, vault string, fills bigint, volume decimal(38,0)"
ADVANCE = "chain_id bigint, as_of bigint, refreshes bigint, moved boolean, dirty boolean, reached bigint"
VIEW_NAMES = (
    "vault_policy", "fills", "settlements", "vault_flows", "vaults", "fee_snapshots", "intents",
    "pending_intents", "protocol_state", "vault",
)


def _sum_merge(c: str) -> F.Column:
    """The sum of partial sums; one past 38 digits leaves it unknown."""
    return F.when(F.count(c) == F.count("*"), sum0(F.col(c))).alias(c)


class StreamIndexer:
    """Keeps an event index and its aggregates current from a stream of raw feed rows.

    `headers` returns the block headers stored by now and is called for every batch; without
    it they are those of `feed`. Without `keep_totals` only the events, the registry and the
    quarantine are kept, for jobs that follow the events themselves.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, out: str, refresh_views: bool = False,
        headers: Callable[[], DataFrame] | None = None, keep_totals: bool = True,
    ):
        self.headers = headers or (lambda: feed.blocks)
        self.spark = spark
        self.feed = feed
        self.out = out.rstrip("/")
        self.catalogue = Catalogue.load(feed.contracts, feed.signatures)
        self.refresh_views = refresh_views
        self.keep_totals = keep_totals
        self.last = self._last_committed()

    # ------------------------------------------------------------------ storage helpers
    def _path(self, name: str, batch_id: int | None = None) -> str:
        return f"{self.out}/{name}" if batch_id is None else f"{self.out}/{name}/batch_id={batch_id}"

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None if schema is None else small_table(self.spark, [], schema)

    def _last_committed(self) -> int:
        done = self._read(self._path("commits"), "batch_id bigint")
        row = done.agg(F.max("batch_id").alias("m")).first()
        return -1 if row is None or row.m is None else int(row.m)

    def _state(self, name: str, schema: str, before: int) -> DataFrame:
        """State table version of the last committed batch before `before` (empty if none)."""
        if self.last < 0:
            return small_table(self.spark, [], schema)
        return self._read(self._path(name, min(self.last, before - 1)), schema)

    def _write_version(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = self._path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _history(self, name: str, before: int) -> DataFrame | None:
        """Rows of all committed batches before `before` of an append-style table."""
        df = self._read(self._path(name))
        if df is None:
            return None
        return df.where(F.col("batch_id") < before)

    # ------------------------------------------------------------------ one micro-batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, cat = self.spark, self.catalogue
        blocks = self.headers()
        arrived = batch.select(*RAW_COLUMNS)
        history = self._history("bronze", batch_id)
        if history is not None:
            arrived = arrived.unionByName(_waiting(history, min(self.last, batch_id - 1)))
        marked = flag_canonical(arrived.select(*_raw_copies(), *RAW_COLUMNS), blocks.where(_block_ranges(arrived)))
        landed = marked.select(
            *_originals(), F.col("address").alias("_address"), "has_header", "canonical", "block_timestamp"
        )
        landed = self._write_version(landed.sortWithinPartitions("chain_id", "_address"), "bronze", batch_id)
        rows = landed.where("has_header")

        # 2. registry
        old_reg = self._state("registry", _REGISTRY_SCHEMA, batch_id)
        found = discover_vaults(_flagged(rows), cat, spark)
        merged = old_reg.unionByName(found).groupBy("chain_id", "vault", "alias", "abi_name", "child_events").agg(
            F.min_by(F.struct("created_block", "created_log_index", "created_tx_hash"),
                     F.struct("created_block", "created_log_index")).alias("c")
        ).select("chain_id", "vault", "c.*", "alias", "abi_name", "child_events")
        reg = self._write_version(merged, "registry", batch_id)

        # 3. classify the rows plus earlier ones of new vaults, and of older vaults from their new start on
        if history is not None:
            known = old_reg.select("chain_id", "vault", F.col("created_block").alias("known_from"))
            changed = reg.join(known, ["chain_id", "vault"], "left").where(
                "known_from is null or created_block < known_from"
            ).select("chain_id", F.col("vault").alias("_address"), "created_block", "known_from")
            rescan = history.where("has_header").join(changed, ["chain_id", "_address"]).where(
                "known_from is null or (canonical and block_number >= created_block and block_number < known_from)"
            )
            rows = rows.unionByName(rescan.select(*rows.columns))
        flagged = _flagged(rows)
        classified = classify(flagged, watch_list(reg, cat, spark), cat.layouts_frame(spark))
        classified = classified.checkpoint(eager=True)
        classified.where(F.col("reason").isNotNull()).select(
            *_originals(), "reason"
        ).write.mode("overwrite").parquet(self._path("quarantine", batch_id))
        fresh = accepted_events(classified)
        stored = self._history("events", batch_id)
        if stored is not None:
            candidates = _block_ranges(classified.where(F.col("reason").isNull()))
            fresh = fresh.join(
                stored.where(candidates).select("chain_id", "block_number", "log_index", "block_hash"),
                ["chain_id", "block_number", "log_index", "block_hash"], "left_anti",
            )
        fresh.sortWithinPartitions("table_name", "chain_id", "block_number", "log_index").write.mode(
            "overwrite"
        ).partitionBy("table_name").parquet(self._path("events", batch_id))
        new_events = self._read(self._path("events", batch_id))
        new_events = (
            new_events if new_events is not None and "table_name" in new_events.columns
            else small_table(self.spark, [], stored.drop("batch_id").schema if stored is not None else _EMPTY_EVENTS)
        )
        t_new = EventTables(new_events, cat)

        if self.keep_totals:
            self._aggregate(batch_id, t_new)
        if self.keep_totals or self.refresh_views:
            self._advance_to(batch_id, landed, new_events, blocks)

        # 6. commit
        small_table(self.spark, [(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(
            self._path("commits", batch_id)
        )
        self.last = batch_id

    def _aggregate(self, batch_id: int, t_new: EventTables) -> None:
        """4. Update the mergeable aggregates and vault balances from the batch's new events."""
        vault_state = self._write_version(
            _merge_vault_partials(self._state("vault_partials", VAULT_PARTIAL, batch_id), _vault_partials(t_new)),
            "vault_partials", batch_id,
        )
        self._write_version(
            _merge_protocol_partials(self._state("protocol_partials", PROTOCOL_PARTIAL, batch_id), _protocol_partials(t_new)),
            "protocol_partials", batch_id,
        )
        self._write_version(
            _merge_hourly(self._state("hourly_partials", HOURLY_PARTIAL, batch_id), _hourly_partials(t_new)),
            "hourly_partials", batch_id,
        )
        self._upsert_balances(batch_id, t_new, vault_state)

    def _advance_to(self, batch_id: int, landed: DataFrame, new_events: DataFrame, blocks: DataFrame) -> None:
        """5. Refresh on advance; late events below the last block mark the chain dirty."""
        touched = new_events.select("chain_id").distinct().withColumn("touched", F.lit(True))
        prev = self._advance(batch_id)
        times = landed.select(F.unix_micros("fetched_at").alias("reached")).unionByName(prev.select("reached"))
        reached = times.agg(F.max("reached").alias("reached")).first().reached
        seen = blocks.where(F.unix_micros("fetched_at") <= F.lit(reached).cast("bigint"))
        adv = _advanced(prev, seen).join(touched, "chain_id", "left").select(
            "chain_id", "as_of", "refreshes", "moved",
            (~F.col("moved") & (F.col("dirty") | F.coalesce("touched", F.lit(False)))).alias("dirty"),
            F.lit(reached).cast("bigint").alias("reached"),
        )
        adv = self._write_version(adv, "advance", batch_id)
        if self.refresh_views:
            self._refresh(batch_id, adv.where("moved"))

    def _upsert_balances(self, batch_id: int, t_new: EventTables, vault_state: DataFrame) -> None:
        """Rewrite the balance rows of vaults touched by this batch; keep the others."""
        spine = self._all_events(batch_id).where(F.col("table_name") == "vault_factory__vault_created")
        created = EventTables(spine, self.catalogue).table("vault_factory__vault_created").select(
            "chain_id", "vault", F.col("block_number").alias("created_at_block"),
            F.col("block_timestamp").alias("created_at_timestamp"),
        )
        touched = t_new.events.select("chain_id", F.col("address").alias("vault")).unionByName(
            t_new.table("vault_factory__vault_created").select("chain_id", "vault")
        ).distinct()
        changed = created.join(touched, ["chain_id", "vault"], "left_semi")
        fresh = _flows_from_partials(changed, vault_state)
        old = self._state("balances", _BALANCE_SCHEMA, batch_id)
        kept = old.join(touched, ["chain_id", "vault"], "left_anti")
        self._write_version(kept.unionByName(fresh), "balances", batch_id)

    def _all_events(self, through: int) -> DataFrame:
        df = self._read(self._path("events"))
        if df is None:
            return small_table(self.spark, [], _EMPTY_EVENTS)
        return df.where(F.col("batch_id") <= through).drop("batch_id")

    def _refresh(self, batch_id: int, chains: DataFrame) -> None:
        """Recompute the ten views of `chains` (chain_id, as_of) from events up to as_of."""
        from chainfold.jobs import all_views

        moved = chains.select("chain_id", "as_of")
        if not moved.take(1):
            return
        events = self._all_events(batch_id).join(F.broadcast(moved), "chain_id").where(
            F.col("block_number") <= F.col("as_of")
        ).drop("as_of")
        views = all_views(EventTables(events, self.catalogue), self.spark)
        for name in VIEW_NAMES:
            df = views[name].join(F.broadcast(moved), "chain_id")
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "chain_id", "as_of"
            ).parquet(f"{self.out}/views/{name}")

    # ------------------------------------------------------------------ driving the stream
    def follow(self, log_stream: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
        """Start indexing new deliveries `every` so often (as "30 seconds") until the returned query is
        stopped; without `every`, index what is there now and end."""
        writer = log_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()

    def run(self, log_stream: DataFrame, checkpoint: str, stop_after_batches: int | None = None) -> None:
        """Drain the stream (available-now trigger), optionally stopping after some batches."""
        query = self.follow(log_stream, checkpoint)
        if stop_after_batches is None:
            query.awaitTermination()
            self.flush()
            return
        start = self.last
        while query.isActive and self._last_committed() < start + stop_after_batches:
            query.awaitTermination(0.5)
        query.stop()

    def flush(self) -> None:
        """After the stream is drained, when all headers are seen, refresh every chain whose last
        block moved or that got events since its last refresh."""
        if not self.refresh_views or self.last < 0:
            return
        adv = _advanced(self._advance(self.last + 1), self.headers())
        adv = adv.withColumn("refreshes", F.col("refreshes") + (F.col("dirty") & ~F.col("moved")).cast("int"))
        adv = adv.withColumns({"moved": F.col("moved") | F.col("dirty"), "dirty": F.lit(False)})
        rows = adv.select(*self._advance(self.last + 1).columns).collect()  # one row per chain
        if any(r.moved for r in rows):
            adv = small_table(self.spark, rows, ADVANCE)
            self._refresh(self.last, adv.where("moved"))
            self._write_version(adv, "advance_drained", self.last)

    def _advance(self, before: int) -> DataFrame:
        """Each chain's last block and refreshes: as drained after the last batch, else as that batch left them."""
        drained = self._read(self._path("advance_drained", min(self.last, before - 1)))
        return self._state("advance", ADVANCE, before) if drained is None else drained

    # ------------------------------------------------------------------ outputs
    def events(self) -> DataFrame:
        return self._all_events(self._last_committed())

    def quarantine(self) -> DataFrame:
        """Rejected rows, with those that still wait for a header counted as orphaned."""
        last = self._last_committed()
        reg = self._read(self._path("registry", last), _REGISTRY_SCHEMA)
        rejected = self._read(self._path("quarantine")).where(F.col("batch_id") <= last).drop("batch_id")
        older = reg.select(F.col("chain_id").alias("_chain"), "vault", "created_block")
        now_valid = (
            (F.col("reason") == "BEFORE_START") & (F.col("chain_id") == F.col("_chain"))
            & (F.lower("address") == F.col("vault")) & (F.col("block_number") >= F.col("created_block"))
        )
        watched = watch_list(reg, self.catalogue, self.spark).select("chain_id", F.col("address").alias("_address"))
        waiting = _waiting(self._read(self._path("bronze")), last).withColumn("_address", F.lower("address"))
        waiting = waiting.join(watched, ["chain_id", "_address"], "left_semi").drop("_address")
        return rejected.join(older, now_valid, "left_anti").unionByName(waiting.withColumn("reason", F.lit("ORPHANED")))

    def vault_balances(self) -> DataFrame:
        return self._read(self._path("balances", self._last_committed()), _BALANCE_SCHEMA)

    def protocol_totals(self, protocol_id: str = V.PROTOCOL_ID) -> DataFrame:
        p = self._read(self._path("protocol_partials", self._last_committed()), PROTOCOL_PARTIAL)
        return _protocol_from_partials(self.catalogue.chains_frame(self.spark), p, protocol_id)

    def hourly_fills(self) -> DataFrame:
        h = self._read(self._path("hourly_partials", self._last_committed()), HOURLY_PARTIAL)
        return h.groupBy("chain_id", "window_start").agg(
            F.sum("fills").cast("bigint").alias("fills"), sum0(F.col("volume")).alias("volume"),
            F.count("vault").cast("bigint").alias("vaults"),
        )

    def current_view(self, name: str) -> DataFrame:
        """A refreshed view as of each chain's latest refresh."""
        written = self.spark.read.parquet(f"{self.out}/views/{name}")
        latest = self.advance().select("chain_id", "as_of")
        return written.join(latest, ["chain_id", "as_of"], "left_semi").drop("as_of")

    def advance(self) -> DataFrame:
        return self._advance(self._last_committed() + 1).select("chain_id", "as_of", F.col("refreshes").cast("bigint").alias("refreshes"))


_REGISTRY_SCHEMA = (
    "chain_id bigint, vault string, created_block bigint, created_log_index bigint, created_tx_hash string, "
    "alias string, abi_name string, child_events array<string>"
)
_BALANCE_SCHEMA = (
    "chain_id bigint, vault string, liquid_balance decimal(38,0), outstanding_exposure decimal(38,0), "
    "accrued_protocol_fees decimal(38,0), total_fees_earned decimal(38,0), total_deposited decimal(38,0), "
    "total_withdrawn decimal(38,0), fill_count bigint, paused boolean, updated_at_block bigint, "
    "updated_at_timestamp bigint"
)
EVENT_SCHEMA = (
    "chain_id bigint, block_number bigint, block_hash string, block_timestamp bigint, log_index bigint, "
    "transaction_hash string, address string, alias string, event_name string, params map<string,string>"
)
_EMPTY_EVENTS = f"{EVENT_SCHEMA}, table_name string"


def _raw_copies() -> list[F.Column]:
    return [F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS]


def _originals() -> list[F.Column]:
    return [F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS]


def _waiting(bronze: DataFrame, batch_id: int) -> DataFrame:
    """Rows that had no header when batch `batch_id` was processed."""
    return bronze.where((F.col("batch_id") == batch_id) & ~F.col("has_header")).select(*RAW_COLUMNS)


def _flagged(bronze: DataFrame) -> DataFrame:
    """Bronze rows as the index takes them: lower-cased, with the originals as `raw_*`."""
    return lower_hex(bronze.select(*_raw_copies(), *RAW_COLUMNS, "canonical", "block_timestamp"))


def _advanced(before: DataFrame, headers: DataFrame) -> DataFrame:
    """`before` (see ADVANCE) with each chain's last block among `headers` and whether it moved."""
    last = headers.groupBy("chain_id").agg(F.max("block_number").alias("b"))
    moved = F.coalesce(F.col("b") > F.coalesce("as_of", F.lit(-1)), F.lit(False))
    return before.drop("moved").join(last, "chain_id", "full_outer").select(
        "chain_id", F.greatest("as_of", "b").alias("as_of"),
        (F.coalesce("refreshes", F.lit(0)) + moved.cast("int")).cast("bigint").alias("refreshes"), moved.alias("moved"),
        F.coalesce("dirty", F.lit(False)).alias("dirty"), "reached",
    )


def _block_ranges(rows: DataFrame) -> F.Column:
    """A filter matching each chain's block range in `rows` (one small row per chain).

    Pushed into the event store scan, it lets row-group statistics skip history
    outside the blocks a batch touches, so the identity check does not reread
    everything stored so far.
    """
    bounds = rows.groupBy("chain_id").agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).collect()
    cond = F.lit(False)
    for b in bounds:
        cond = cond | ((F.col("chain_id") == b.chain_id) & F.col("block_number").between(b.lo, b.hi))
    return cond


# ---------------------------------------------------------------------- partial aggregates
def _vault_partials(t: EventTables) -> DataFrame:
    base = ["chain_id", F.col("address").alias("vault"), "_seq", "block_number", "block_timestamp"]
    parts = [
        t.table("liquidity_vault__deposit").select(*base, F.col("assets_dec").alias("dep")),
        t.table("liquidity_vault__withdraw").select(*base, F.col("assets_dec").alias("wd")),
        t.table("liquidity_vault__fast_filled").select(*base, F.col("outputAmount_dec").alias("adv"), F.lit(1).alias("fill")),
        t.table("liquidity_vault__reimbursement_recorded").select(
            *base, F.col("amountReceived_dec").alias("recv"), F.col("exposureCleared_dec").alias("clr")
        ),
        t.table("liquidity_vault__fees_accrued").select(
            *base, F.col("toProtocol_dec").alias("prot"), plus(F.col("toProtocol_dec"), F.col("toLps_dec")).alias("fees")
        ),
        t.table("liquidity_vault__paused_set").select(*base, F.col("paused").alias("paused_text")),
    ]
    u = V.union_all(parts)
    return u.groupBy("chain_id", "vault").agg(
        *[sum0(F.col(c)).alias(c) for c in ("dep", "wd", "adv", "recv", "clr", "prot", "fees")],
        F.count("fill").alias("fill_count"),
        F.max(F.when(F.col("paused_text").isNotNull(), F.col("_seq"))).alias("paused_seq"),
        F.max_by("paused_text", F.when(F.col("paused_text").isNotNull(), F.col("_seq"))).alias("paused_text"),
        F.max("block_number").alias("last_block"),
        F.max("block_timestamp").alias("last_ts"),
    )


def _merge_vault_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("chain_id", "vault").agg(
        *[_sum_merge(c) for c in ("dep", "wd", "adv", "recv", "clr", "prot", "fees")],
        F.sum("fill_count").cast("bigint").alias("fill_count"),
        F.max("paused_seq").alias("paused_seq"),
        F.max_by("paused_text", "paused_seq").alias("paused_text"),
        F.max("last_block").alias("last_block"),
        F.max("last_ts").alias("last_ts"),
    )


def _flows_from_partials(created: DataFrame, partials: DataFrame) -> DataFrame:
    j = created.join(partials, ["chain_id", "vault"], "left")

    def z(c: str) -> F.Column:
        """0 for a vault without events; a sum past 38 digits stays NULL."""
        return F.when(F.col("last_block").isNull(), F.lit(0)).otherwise(F.col(c)).cast(NUM_TYPE)

    return j.select(
        "chain_id", "vault",
        plus(minus(z("dep"), z("wd"), z("adv")), z("recv")).alias("liquid_balance"),
        minus(z("adv"), z("clr")).alias("outstanding_exposure"),
        z("prot").alias("accrued_protocol_fees"), z("fees").alias("total_fees_earned"),
        z("dep").alias("total_deposited"), z("wd").alias("total_withdrawn"),
        F.coalesce("fill_count", F.lit(0)).cast("bigint").alias("fill_count"),
        text_flag(F.col("paused_text")).alias("paused"),
        F.coalesce("last_block", "created_at_block").alias("updated_at_block"),
        F.coalesce("last_ts", "created_at_timestamp").alias("updated_at_timestamp"),
    )


def _protocol_partials(t: EventTables) -> DataFrame:
    c = ["chain_id", "block_number", "block_timestamp"]
    stamp = F.lit(1).alias("_stamp")
    parts = [
        t.table("intent_router__intent_created").select(
            *c, stamp, F.lit(1).alias("intent"), (F.col("tokenOut") != ZERO_ADDRESS).cast("int").alias("trade")
        ),
        t.table("liquidity_vault__fast_filled").select(
            *c, stamp, F.lit(1).alias("fill"), F.col("outputAmount_dec").alias("out"),
            F.col("block_timestamp").alias("fill_ts"),
        ),
        t.table("liquidity_vault__reimbursement_recorded").select(*c, stamp, F.col("exposureCleared_dec").alias("clr")),
        t.table("liquidity_vault__fees_accrued").select(
            *c, stamp, plus(F.col("toProtocol_dec"), F.col("toLps_dec")).alias("fee")
        ),
        t.table("vault_factory__vault_created").select(*c, stamp, F.lit(1).alias("vault")),
        t.table("liquidity_vault__swap_fell_back").select("chain_id", F.lit(1).alias("fallback")),
    ]
    for event in ("LpReimbursed", "RecipientPaidByFallback", "HeldForVault"):
        for _, df in t.tables_of(V.RECEIVER_ABI, event):
            parts.append(df.select(*c, stamp, F.lit(1).alias("settle")))
    u = V.union_all(parts)
    return u.groupBy("chain_id").agg(
        F.count("intent").alias("intents"), F.coalesce(F.sum("trade"), F.lit(0)).cast("bigint").alias("trades"),
        F.count("fill").alias("fills"), F.count("settle").alias("settles"), F.count("fallback").alias("fallbacks"),
        F.count("vault").alias("vaults"), sum0(F.col("out")).alias("out_sum"), sum0(F.col("clr")).alias("clr_sum"),
        F.min("fill_ts").alias("min_fill_ts"), sum0(F.col("fee")).alias("fee_sum"),
        F.max(F.when(F.col("_stamp").isNotNull(), F.col("block_number"))).alias("max_block"),
        F.max(F.when(F.col("_stamp").isNotNull(), F.col("block_timestamp"))).alias("max_ts"),
    )


def _merge_protocol_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    counts = ("intents", "trades", "fills", "settles", "fallbacks", "vaults")
    return old.unionByName(new).groupBy("chain_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        *[_sum_merge(c) for c in ("out_sum", "clr_sum", "fee_sum")],
        F.min("min_fill_ts").alias("min_fill_ts"), F.max("max_block").alias("max_block"), F.max("max_ts").alias("max_ts"),
    )


def _protocol_from_partials(chains: DataFrame, p: DataFrame, protocol_id: str) -> DataFrame:
    j = chains.join(p, "chain_id", "left")

    def z(c: str) -> F.Column:
        """0 for a chain without events; a sum past 38 digits stays NULL."""
        return F.when(F.col("intents").isNull(), F.lit(0)).otherwise(F.col(c)).cast(NUM_TYPE)

    pending = minus(z("out_sum"), z("clr_sum"))

    def n(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "chain_id", F.lit(protocol_id).alias("id"), n("intents").alias("intents_created"),
        n("trades").alias("trade_intents_created"), n("fills").alias("intents_filled"),
        n("settles").alias("intents_settled"), n("fallbacks").alias("intents_fallen_back"),
        n("vaults").alias("vault_count"), pending.alias("pending_settlement_value"),
        F.when(pending > 0, F.coalesce("min_fill_ts", F.lit(0))).otherwise(0).cast("bigint").alias("oldest_unsettled_timestamp"),
        z("fee_sum").alias("total_fees_earned"),
        F.col("max_block").alias("updated_at_block"), F.col("max_ts").alias("updated_at_timestamp"),
    )


def _hourly_partials(t: EventTables) -> DataFrame:
    ff = t.table("liquidity_vault__fast_filled")
    hour = F.timestamp_seconds(F.floor(F.col("block_timestamp") / 3600) * 3600)
    return ff.groupBy("chain_id", hour.alias("window_start"), F.col("address").alias("vault")).agg(
        F.count(F.lit(1)).alias("fills"), sum0(F.col("outputAmount_dec")).alias("volume")
    )


def _merge_hourly(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("chain_id", "window_start", "vault").agg(
        F.sum("fills").cast("bigint").alias("fills"), _sum_merge("volume")
    )


def log_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The raw feed as a file stream over a landing folder of Parquet deliveries."""
    return file_stream(spark, schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def file_stream(spark: SparkSession, schema) -> DataStreamReader:
    """A reader that takes up every file: by default those a week older than the newest are passed over."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


__all__ = ["StreamIndexer", "file_stream", "log_stream"]
