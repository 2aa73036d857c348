"""Runnable jobs: each takes a Spark session and the folder of input tables.

These are the entry points a data team schedules. Each job reads the feed
tables under ``root`` (``chain_logs``, ``chain_blocks``, ``chain_heads``,
``watched_contracts``, ``event_signatures``), builds or reuses the event index,
and returns a DataFrame with the documented columns. Jobs that write tables
write under a fresh folder in the session's shared work root
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.operators.index import IndexRun
from chainfold.operators.logs import canonical_logs
from chainfold.plans import audits as A
from chainfold.plans import books as B
from chainfold.plans import capital as C
from chainfold.plans import crosschain as X
from chainfold.plans import earnings as E
from chainfold.plans import increments as N
from chainfold.plans import ingest_jobs as J
from chainfold.plans import lookups as L
from chainfold.plans import pricing as P
from chainfold.plans import new_contracts as K
from chainfold.plans import reports as R
from chainfold.plans import router_rules as U
from chainfold.plans import views as V
from chainfold.plans.index import Index, open_index
from chainfold.sources.feed import Feed
from chainfold.sources.store import new_run_dir

FILL_COLUMNS = (
    "chain_id", "id", "intent_id", "vault", "recipient", "signer", "input_amount", "output_amount", "fee_amount",
    "fee_bps", "delivered_via", "token_out", "amount_out", "block_number", "timestamp", "tx_hash",
)
SETTLEMENT_COLUMNS = (
    "chain_id", "id", "intent_id", "outcome", "counterparty", "held_for_vault", "amount", "via_proof", "cctp_nonce",
    "block_number", "timestamp", "tx_hash", "receiver",
)
EVENT_COLUMNS = ("table_name", "chain_id", "block_number", "log_index", "transaction_hash", "address", "params")
DEFAULT_TABLE = "liquidity_vault__fast_filled"
#: Fee policies to try out: fees at base, mid, high and critical utilisation, then the three thresholds.
TRIAL_LADDERS = ((10, 25, 60, 120, 5000, 7500, 9000), (20, 20, 20, 20, 5000, 7500, 9000), (5, 30, 90, 200, 4000, 7000, 8500))


def _ix(spark: SparkSession, root: str) -> Index:
    return open_index(spark, root)


# ---------------------------------------------------------------------------- index stages
def normalize_chain_logs(spark, root):
    """The validated feed: canonical logs only, hex lower-cased, one row per log with its first fetch time."""
    feed = Feed.from_dir(spark, root)
    from chainfold.operators.logs import normalize_chain_logs as run
    return run(feed.logs, feed.blocks)


def quarantine_chain_logs(spark, root):
    """Rows of watched contracts the index rejects, each with the first reason (orphaned, before start, unknown event, malformed)."""
    return _ix(spark, root).rejected()


def filter_contract_logs(spark, root):
    """Canonical logs of the manifest's fixed contracts from each start block on, tagged with the alias."""
    index = IndexRun.of(spark, Feed.from_dir(spark, root))
    from chainfold.operators.index import filter_contract_logs as run
    return run(index.canonical(), index.catalogue.fixed_frame(spark)).select(
        "chain_id", "block_number", "log_index", "block_hash", "transaction_hash", "address", "topics", "data", "alias"
    )


def discover_vaults(spark, root):
    """The vault registry: every vault the factory created on each chain, at its earliest creation log."""
    return _ix(spark, root).vault_registry().select(
        "chain_id", "vault", "created_block", "created_log_index", "created_tx_hash"
    )


def route_vault_logs(spark, root):
    """Canonical logs of discovered vaults from their creation block on, limited to the events a vault may emit."""
    ix = _ix(spark, root)
    from chainfold.operators.index import route_vault_logs as run
    return run(ix.run.canonical(), ix.vault_registry(), ix.catalogue.layouts_frame(spark)).select(
        "chain_id", "block_number", "log_index", "transaction_hash", "address", "topics", "data", "event_name"
    )


def decode_event_logs(spark, root):
    """Every accepted log decoded into named parameter text, tagged with its typed table name."""
    return _ix(spark, root).tables.events.select(*EVENT_COLUMNS)


def attach_block_timestamps(spark, root):
    """The block time of every decoded event, from the stored canonical header."""
    return _ix(spark, root).tables.events.select("table_name", "chain_id", "block_number", "log_index", "block_timestamp")


def filter_finalized(spark, root):
    """Decoded events in blocks at or below their chain's finalized head."""
    ix = _ix(spark, root)
    return J.filter_finalized(ix.tables.events, ix.feed.heads).select("table_name", "chain_id", "block_number", "log_index")


def ingest_event_tables(spark, root):
    """The index job: registry, quarantine and the typed event tables written to the work folder; returns per-table counts."""
    return J.ingest_event_tables(spark, Feed.from_dir(spark, root), new_run_dir(spark, "ingest"))


def add_contract_to_index(spark, root, alias: str = "settlement_receiver_2"):
    """Index all contracts but `alias`, then bring it in; returns each table's rows before and the rows added.

    An index in use takes up a contract with `plans.new_contracts.add_contract`.
    """
    return K.extend_index(spark, Feed.from_dir(spark, root), new_run_dir(spark, "extended"), alias)


def topic_coverage(spark, root):
    """Observed event selectors per chain with log and address counts, flagged when the catalogue does not declare them."""
    feed = Feed.from_dir(spark, root)
    return J.topic_coverage(canonical_logs(feed.logs, feed.blocks), feed.signatures)


def seal_event_history(spark, root):
    """Split the event store at each chain's finalized head into sealed and hot tiers; returns per-chain counts."""
    ix = _ix(spark, root)
    return J.seal_event_history(spark, ix.tables.events, ix.feed.heads, ix.catalogue, new_run_dir(spark, "tiers"))


def read_hot_and_sealed(spark, root, table: str = DEFAULT_TABLE):
    """One event table read back as the union of its sealed and hot tiers, each row tagged with its tier."""
    ix = _ix(spark, root)
    out = new_run_dir(spark, "tiers")
    J.seal_event_history(spark, ix.tables.events, ix.feed.heads, ix.catalogue, out).collect()
    return J.read_hot_and_sealed(spark, out, ix.catalogue, table)


def backfill_by_block_windows(spark, root, window: int = 4000):
    """Cold catch-up in consecutive block windows, committing per window; returns per-table counts."""
    return J.backfill_by_block_windows(spark, Feed.from_dir(spark, root), new_run_dir(spark, "backfill"), window)


def incremental_ingest_merge(spark, root, cutoff_micros: int | None = None):
    """Two deliveries split at the median fetch time (or `cutoff_micros`), merged by log identity."""
    return J.incremental_ingest_merge(spark, Feed.from_dir(spark, root), new_run_dir(spark, "merge"), cutoff_micros)


def index_status(spark, root):
    """Per chain: last stored block, sealed boundary, chain tip and lag in blocks."""
    feed = Feed.from_dir(spark, root)
    return J.index_status(feed.blocks, feed.heads)


def read_event_table(spark, root, table: str = "vault_factory__vault_created"):
    """One typed event table by name; a table without events returns no rows but all its columns."""
    return _ix(spark, root).tables.table(table)


def log_quality_report(spark, root):
    """Per chain counts of what the feed held (repeats, orphans, mixed case, late rows) and what the index did with it."""
    ix = _ix(spark, root)
    return J.log_quality_report(ix.feed.logs, ix.feed.blocks, ix.run.canonical(), ix.rejected(), ix.tables.events)


def late_log_report(spark, root):
    """How long after its block each canonical log was fetched, in four delay buckets per chain."""
    feed = Feed.from_dir(spark, root)
    return J.late_log_report(canonical_logs(feed.logs, feed.blocks))


def reorg_report(spark, root):
    """Per chain and block, logs fetched under hashes the stored headers do not hold."""
    feed = Feed.from_dir(spark, root)
    return J.reorg_report(feed.logs, feed.blocks)


def header_link_audit(spark, root):
    """Whether stored headers chain together where consecutive blocks are both present."""
    return J.header_link_audit(Feed.from_dir(spark, root).blocks)


# ---------------------------------------------------------------------------- views
def vault_policy(spark, root):
    """Each vault's current fee ladder, fill limits and reserve floor."""
    return V.vault_policy(_ix(spark, root).tables)


def fills(spark, root):
    """One row per vault fast fill, with how the output reached the recipient."""
    return V.fills(_ix(spark, root).tables).select(*FILL_COLUMNS)


def settlements(spark, root):
    """Settlement outcomes of both receivers, with proof details."""
    return V.settlements(_ix(spark, root).tables).select(*SETTLEMENT_COLUMNS)


def vault_flows(spark, root):
    """Per vault: balances, fees, fill count and pause state folded from its events."""
    return V.vault_flows(_ix(spark, root).tables)


def vaults(spark, root):
    """Each vault's policy, balances, utilisation and the fee its ladder implies now."""
    return V.vaults(_ix(spark, root).tables)


def fee_snapshots(spark, root):
    """Running balances, utilisation and fee of each vault after every movement, priced with the current policy."""
    return V.fee_snapshots(_ix(spark, root).tables)


def intents(spark, root):
    """Each intent created on a chain, with its fill and settlement status on that chain."""
    return V.intents(_ix(spark, root).tables)


def pending_intents(spark, root):
    """Intents with no fill on their own chain, oldest first."""
    return V.pending_intents(V.intents(_ix(spark, root).tables))


def protocol_state(spark, root, protocol_id: str = V.PROTOCOL_ID):
    """One row of protocol-wide totals per chain."""
    return V.protocol_state(_ix(spark, root).tables, spark, protocol_id)


def first_vault(spark, root):
    """The first vault created on each chain, with its full state."""
    return V.first_vault(V.vaults(_ix(spark, root).tables))


# ---------------------------------------------------------------------------- lookups
def _default_vault(t) -> str:
    row = V.vault_policy(t).orderBy("created_at_block", "vault", "chain_id").select("vault").first()
    return row.vault if row else ""


def _default_intent(t) -> str:
    row = V.fills(t).orderBy("timestamp", "chain_id", "block_number", "log_index").select("intent_id").first()
    return row.intent_id if row else ""


def vault_by_id(spark, root, vault: str | None = None):
    """One vault's state by address; without an address, the first vault ever created."""
    t = _ix(spark, root).tables
    return L.vault_by_id(V.vaults(t), vault if vault is not None else _default_vault(t))


def fill_for_intent(spark, root, intent: str | None = None):
    """The earliest fill of an intent per chain; without an id, the intent of the first fill."""
    t = _ix(spark, root).tables
    return L.fill_for_intent(V.fills(t), intent if intent is not None else _default_intent(t))


def entity_by_id(spark, root, entity: str | None = None):
    """Events at one position id; without an id, the position of the first vault creation."""
    t = _ix(spark, root).tables
    if entity is None:
        row = t.table("vault_factory__vault_created").orderBy("block_number", "log_index", "chain_id").first()
        entity = f"{row.block_number:012d}-{row.log_index:06d}" if row else ""
    return L.entity_by_id(t.events, entity)


def recent_rows(spark, root, table: str = DEFAULT_TABLE, n: int = 10):
    """The newest n events of one table per chain."""
    return L.recent_rows(_ix(spark, root).tables, table, n)


def oldest_pending(spark, root, n: int = 50):
    """The first page of pending intents per chain, oldest first."""
    return L.oldest_pending(V.unfilled(V.intents(_ix(spark, root).tables)), n)


def list_vaults(spark, root):
    """Vault summary per chain in creation order: what fee each vault charges now."""
    return L.list_vaults(V.vaults(_ix(spark, root).tables))


def capped_pending_page(spark, root, max_rows: int = 1000):
    """Pending intents of all chains capped at max_rows, reporting whether the cap cut the list short."""
    return L.capped_pending_page(V.unfilled(V.intents(_ix(spark, root).tables)), max_rows)


def all_views(t, spark) -> dict[str, DataFrame]:
    """The ten entity views over one set of event tables, sharing policy, fills and settlements."""
    policy = V.vault_policy(t)
    flows = V.vault_flows(t, policy)
    vaults_df = V.vaults(t, policy, flows)
    fills_df = V.fills(t)
    settlements_df = V.settlements(t)
    intents_df = V.intents(t, fills_df, settlements_df)
    return {
        "vault_policy": policy, "fills": fills_df.select(*FILL_COLUMNS),
        "settlements": settlements_df.select(*SETTLEMENT_COLUMNS), "vault_flows": flows, "vaults": vaults_df,
        "fee_snapshots": V.fee_snapshots(t, policy), "intents": intents_df,
        "pending_intents": V.pending_intents(intents_df),
        "protocol_state": V.protocol_state(t, spark, V.PROTOCOL_ID, fills_df, settlements_df),
        "vault": V.first_vault(vaults_df),
    }


DEFAULT_SQL = (
    "SELECT v.chain_id, count(*) AS vaults, sum(v.fill_count) AS fills, max(p.intents_created) AS intents "
    "FROM vaults v JOIN protocol_state p ON v.chain_id = p.chain_id GROUP BY v.chain_id"
)


def sql_over_views(spark, root, query: str = DEFAULT_SQL):
    """Run a read-only SQL query over the typed event tables and the ten views."""
    t = _ix(spark, root).tables
    return L.sql_over_views(spark, t, all_views(t, spark), query)


def holder_balances(spark, root):
    """Settlement-asset balance of every holder from its Transfer events."""
    return L.holder_balances(_ix(spark, root).tables)


def top_holders(spark, root, n: int = 20):
    """The n largest settlement-asset balances per chain."""
    return L.top_holders(L.holder_balances(_ix(spark, root).tables), n)


def balance_of(spark, root, address: str | None = None):
    """One address's settlement-asset balance per chain; without one, the largest holder's."""
    t = _ix(spark, root).tables
    balances = L.holder_balances(t)
    if address is None:
        row = balances.orderBy(F.col("balance").desc(), "holder", "chain_id").select("holder").first()
        address = row.holder if row else ""
    return L.balance_of(balances, t.chains(spark), address)


def top_vaults_by_exposure(spark, root, n: int = 10):
    """The n vaults carrying the most outstanding exposure per chain, with their share of the total."""
    return L.top_vaults_by_exposure(V.vaults(_ix(spark, root).tables), n)


# ---------------------------------------------------------------------------- audits
def check_invariants(spark, root):
    """Violations of the ledger's invariants per chain and rule, written as a table and read back."""
    ix = _ix(spark, root)
    t = ix.tables
    policy = V.vault_policy(t)
    flows = V.vault_flows(t, policy)
    fills_df, settlements_df = V.fills(t), V.settlements(t)
    result = A.check_invariants(
        spark, t.chains(spark), t.events, V.vaults(t, policy, flows), flows, V.snapshots(t, policy),
        V.protocol_state(t, spark, V.PROTOCOL_ID, fills_df, settlements_df), V.intents(t, fills_df, settlements_df),
        t.table("vault_factory__vault_created"),
    )
    out = new_run_dir(spark, "violations")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


#: The columns that tell an entity's rows apart.
ENTITY_KEYS = {
    "vault_policy": ["chain_id", "vault"], "vault_flows": ["chain_id", "vault"], "vaults": ["chain_id", "id"],
    "fills": ["chain_id", "id"], "settlements": ["chain_id", "id"], "intents": ["chain_id", "id"],
    "pending_intents": ["chain_id", "id"], "protocol_state": ["chain_id"], "vault": ["chain_id"],
}


def check_parity(spark, root, copy: DataFrame, entity: str = "vaults"):
    """Differences between an entity view and a copy of it kept elsewhere, one row per differing column."""
    views = all_views(_ix(spark, root).tables, spark)
    return A.parity_with_copy(views[entity], copy, ENTITY_KEYS[entity])


def check_ledger_parity(spark, root):
    """Vault balances of the folded view against the same balances summed from the ledger."""
    t = _ix(spark, root).tables
    policy = V.vault_policy(t)
    actual = V.vault_flows(t, policy).select("chain_id", "vault", "liquid_balance", "outstanding_exposure")
    expected = (
        R.vault_ledger(t, policy).groupBy("chain_id", "vault")
        .agg(F.sum("d_liquid").alias("liquid_balance"), F.sum("d_exposure").alias("outstanding_exposure"))
        .join(policy.select("chain_id", "vault"), ["chain_id", "vault"], "right")
        .select("chain_id", "vault",
                F.coalesce("liquid_balance", F.lit(0).cast("decimal(38,0)")).alias("liquid_balance"),
                F.coalesce("outstanding_exposure", F.lit(0).cast("decimal(38,0)")).alias("outstanding_exposure"))
    )
    return A.check_parity(actual, expected, ["chain_id", "vault"])


def amount_overflow_audit(spark, root):
    """uint256 values too wide for the decimal companion, counted per table and parameter."""
    ix = _ix(spark, root)
    return A.amount_overflow_audit(spark, ix.tables.events, ix.catalogue)


def fill_route_audit(spark, root):
    """Fills whose intent is unknown on every chain or addressed only to other chains."""
    t = _ix(spark, root).tables
    return A.fill_route_audit(t, V.fills(t))


def multi_filled_intents(spark, root):
    """Intents fast-filled more than once on a chain."""
    return A.multi_filled_intents(V.fills(_ix(spark, root).tables))


def settlement_vault_mismatch(spark, root):
    """Settlements that repay or hold for a vault other than the one that filled the intent."""
    t = _ix(spark, root).tables
    return A.settlement_vault_mismatch(V.settlements(t), V.fills(t))


def fill_fee_over_max(spark, root):
    """Fills charging a higher fee rate than the intent addressed to that chain allowed."""
    t = _ix(spark, root).tables
    return A.fill_fee_over_max(t, V.fills(t))


def expired_pending_intents(spark, root):
    """Intents past their deadline with no fill and no settlement on any chain."""
    ix = _ix(spark, root)
    t = ix.tables
    return A.expired_pending_intents(t, ix.feed.blocks, V.fills(t), V.settlements(t))


def held_for_vault_open(spark, root):
    """Funds held for a vault and not yet released to it by a later reimbursement."""
    return A.held_for_vault_open(V.settlements(_ix(spark, root).tables))


# ---------------------------------------------------------------------------- cross-chain
def _merged(spark, root):
    t = _ix(spark, root).tables
    fills_df, settlements_df = V.fills(t), V.settlements(t)
    return X.merge_cross_chain(V.intents(t, fills_df, settlements_df), fills_df, settlements_df)


def merge_cross_chain(spark, root):
    """Each intent resolved against fills and settlements on the chain it is addressed to."""
    return _merged(spark, root).select(*X.MERGE_COLUMNS)


def fill_latency(spark, root):
    """Seconds from intent creation on the source chain to its first fill on the destination."""
    return X.fill_latency(_merged(spark, root))


def settlement_latency(spark, root):
    """Seconds from an intent's first fill to its first settlement on the destination."""
    return X.settlement_latency(_merged(spark, root))


def route_volume(spark, root):
    """Intent counts and money moved per source and destination chain pair."""
    return X.route_volume(_merged(spark, root))


def sender_activity(spark, root):
    """Per sender: intents created, amounts, and how many were filled across chains."""
    return X.sender_activity(_merged(spark, root))


def intent_status_summary(spark, root):
    """Intent counts and amounts per combination of cross-chain fill and settlement status."""
    return X.intent_status_summary(_merged(spark, root))


def approx_fill_latency_quantiles(spark, root):
    """Sketch-based median and 95th percentile of fill latency per route."""
    return X.approx_fill_latency_quantiles(X.fill_latency(_merged(spark, root)))


def approx_fill_amount_quantiles(spark, root):
    """Sketch-based median, 90th and 99th percentile of fill output per vault."""
    return X.approx_fill_amount_quantiles(V.fills(_ix(spark, root).tables))


def vault_cross_chain_summary(spark, root):
    """Vault states of all chains rolled up per vault address."""
    return X.vault_cross_chain_summary(V.vaults(_ix(spark, root).tables))


def stacked_vaults(spark, roots: dict[str, str]):
    """The vaults view of several deployments (feed folders), stacked and tagged by name."""
    return X.union_deployments({name: V.vaults(_ix(spark, root).tables) for name, root in roots.items()})


def vaults_by_deployment(spark, root):
    """Every vault's state, tagged with the factory whose contracts on that chain it belongs to."""
    ix = _ix(spark, root)
    factory = ix.vault_registry().select("chain_id", F.col("vault").alias("id"), F.concat_ws("-", "alias", "chain_id").alias("deployment"))
    return V.vaults(ix.tables).join(factory, ["chain_id", "id"], "left")


def intent_lifecycle_sla(spark, root, latencies: tuple[int, ...] = (60, 300, 3600, 86400)):
    """Per route and day, the share of intents filled and settled within each of `latencies` seconds."""
    return X.intent_lifecycle_sla(_merged(spark, root), latencies)


# ---------------------------------------------------------------------------- reports
def daily_protocol_activity(spark, root):
    """Daily intents, fills, settlements, volumes, fees and liquidity moves per chain."""
    t = _ix(spark, root).tables
    return R.daily_protocol_activity(t, V.fills(t), V.settlements(t))


def cumulative_protocol_daily(spark, root):
    """Running protocol totals at the end of each active day per chain."""
    t = _ix(spark, root).tables
    return R.cumulative_protocol_daily(t, V.fills(t), V.settlements(t))


def approx_distinct_senders_daily(spark, root):
    """Estimated distinct intent senders per chain and day, with exact intent counts."""
    return R.approx_distinct_senders_daily(_ix(spark, root).tables)


def vault_daily_close(spark, root):
    """Each vault's balances, utilisation and fee at its last movement of each day."""
    return R.vault_daily_close(V.snapshots(_ix(spark, root).tables))


def fee_tier_durations(spark, root):
    """Seconds each vault spent in each fee tier by block time."""
    ix = _ix(spark, root)
    return R.fee_tier_durations(V.snapshots(ix.tables), ix.feed.blocks)


def fee_tier_transitions(spark, root):
    """Every movement at which a vault's fee tier changed."""
    return R.fee_tier_transitions(V.snapshots(_ix(spark, root).tables))


def vault_fees_daily(spark, root):
    """Daily fills, volume and fees per vault."""
    t = _ix(spark, root).tables
    return R.vault_fees_daily(t, V.vault_policy(t))


def vault_ledger(spark, root):
    """The signed ledger of vault money movements, one line per event."""
    t = _ix(spark, root).tables
    return R.vault_ledger(t, V.vault_policy(t))


def vault_policy_history(spark, root):
    """Every version of each vault's policy and limits with the block range it was in force."""
    t = _ix(spark, root).tables
    return R.vault_policy_history(t, V.vault_policy(t))


def lp_share_balances(spark, root):
    """Liquidity-provider share positions per vault and holder."""
    t = _ix(spark, root).tables
    return R.lp_share_balances(t, V.vault_policy(t))


def contract_owners(spark, root):
    """Current owner of each fixed contract and vault."""
    ix = _ix(spark, root)
    return R.contract_owners(spark, ix.tables, ix.catalogue, V.vault_policy(ix.tables))


def router_settings(spark, root):
    """The intent router's current switches, limits and destinations per chain."""
    t = _ix(spark, root).tables
    return R.router_settings(t, t.chains(spark))


def receiver_reporters(spark, root):
    """Each settlement receiver's reporters and whether they are allowed now."""
    return R.receiver_reporters(_ix(spark, root).tables)


def intent_timeline(spark, root, intent: str | None = None):
    """Every event naming one intent; without an id, the intent of the first fill."""
    t = _ix(spark, root).tables
    return R.intent_timeline(t.events, intent if intent is not None else _default_intent(t))


# ---------------------------------------------------------------------------- fees, earnings and open work
def fill_fee_vs_ladder(spark, root):
    """The fee rate of every fill beside the one its vault's ladder gave just before it."""
    return P.fill_fee_vs_ladder(_ix(spark, root).tables)


def fill_candidates(spark, root):
    """For every open intent, how many vaults could fill it now, and which is cheapest."""
    t = _ix(spark, root).tables
    fills_df, settlements_df = V.fills(t), V.settlements(t)
    intents_df = V.intents(t, fills_df, settlements_df)
    return P.fill_candidates(X.open_intents(intents_df, fills_df, settlements_df), V.vaults(t))


def lp_fee_earnings(spark, root):
    """What each liquidity provider has earned in fees from each vault."""
    return E.lp_fee_earnings(_ix(spark, root).tables)


def router_in_flight_history(spark, root):
    """The router's total value in flight after every change, against the cap in force at that moment."""
    return E.router_in_flight_history(_ix(spark, root).tables)


def fee_policy_backtest(spark, root, ladders=TRIAL_LADDERS):
    """What each vault would have earned under other fee ladders, and the fills it would have lost."""
    return P.fee_policy_backtest(_ix(spark, root).tables, ladders)


def vault_limit_breaches(spark, root):
    """Fills made while the vault was paused or against its limits at that moment."""
    return P.vault_limit_breaches(_ix(spark, root).tables)


def exposure_aging(spark, root):
    """Unreimbursed advances per vault and age band."""
    ix = _ix(spark, root)
    return C.exposure_aging(ix.tables, ix.feed.blocks)


def vault_yield_daily(spark, root):
    """Each vault's daily fees for liquidity providers against the capital held, as a yearly rate."""
    ix = _ix(spark, root)
    return C.vault_yield_daily(ix.tables, ix.feed.blocks)


def reconcile_vault_books(spark, root, out: str | None = None):
    """Vaults' deposits, withdrawals and reimbursements against transfers and payouts; mismatches are written under `out`."""
    return B.reconcile_vault_books(_ix(spark, root).tables, out or new_run_dir(spark, "books"))


def router_rule_audit(spark, root):
    """Intents that the router accepted against its own rules and settings at that moment."""
    return U.router_rule_audit(_ix(spark, root).tables)


def trade_execution(spark, root):
    """How intents that ask for another token were served, per destination chain and token."""
    return X.trade_execution(_merged(spark, root))


def intent_money_trail(spark, root):
    """Every intent with all money paid, repaid, held and charged for it, and what is wrong with it."""
    t = _ix(spark, root).tables
    fees = t.table("liquidity_vault__fees_accrued")
    return X.intent_money_trail(_merged(spark, root), V.fills(t), V.settlements(t), fees)


# ---------------------------------------------------------------------------- daily increments
def seal_daily_increments(spark, root, out: str | None = None):
    """Seal what was finalized on every date not run yet; returns one row per chain and date of all runs.

    `out` is the folder of earlier runs; without it, a new one is sealed from the first date on.
    """
    ix = _ix(spark, root)
    return N.seal_daily_increments(spark, ix.tables, ix.feed, out or new_run_dir(spark, "sealed")).select(
        "chain_id", "run_date", "sealed_through", "sealed_rows", "late_rows", "hot_rows"
    )


def intent_change_feed(spark, root, out: str | None = None):
    """Publish what each day's delivery changed in the cross-chain state of intents; returns all changes.

    `out` is the folder published to before; without it, a new one is filled from the first date on.
    """
    ix = _ix(spark, root)
    return N.publish_intent_changes(spark, ix.tables, ix.feed, out or new_run_dir(spark, "intent-changes")).select(
        "delivery_date", "change", *X.MERGE_COLUMNS
    )
