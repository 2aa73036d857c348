"""What vaults booked against what token transfers and settlement receivers recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.functions.columns import NUM_TYPE, sum0
from chainfold.plans.views import RECEIVER_ABI, VAULT, union_all, vault_policy
from chainfold.sources.store import EventTables

ASSET = "settlement_asset"
BOOKS = ("DEPOSIT", "WITHDRAW", "REIMBURSEMENT")


def book_items(t: EventTables, vaults: DataFrame) -> DataFrame:
    """Every item of the vaults' books with the amount booked and the amount moved elsewhere.

    Deposits and withdrawals are compared by transaction with the transfers of the settlement
    asset, reimbursements by intent with the payouts of the receivers. Transfers in transactions
    without a deposit or withdrawal of the vault belong to no item.
    """
    def side(df: DataFrame, book: str, vault: str, item: str, amount: str, column: str) -> DataFrame:
        return df.select(
            "chain_id", F.col(vault).alias("vault"), F.lit(book).alias("book"), F.col(item).alias("item"), F.col(amount).alias(column),
            F.lit(column == "booked" or book == "REIMBURSEMENT").alias("counts"),
        )

    transfers = t.table(f"{ASSET}__transfer")
    rows = union_all([
        side(t.table(f"{VAULT}__deposit"), "DEPOSIT", "address", "tx_hash", "assets_dec", "booked"),
        side(transfers, "DEPOSIT", "to", "tx_hash", "value_dec", "moved"),
        side(t.table(f"{VAULT}__withdraw"), "WITHDRAW", "address", "tx_hash", "assets_dec", "booked"),
        side(transfers, "WITHDRAW", "from", "tx_hash", "value_dec", "moved"),
        side(t.table(f"{VAULT}__reimbursement_recorded"), "REIMBURSEMENT", "address", "intentId", "amountReceived_dec", "booked"),
        *(side(df, "REIMBURSEMENT", "vault", "intentId", "amount_dec", "moved") for _, df in t.tables_of(RECEIVER_ABI, "LpReimbursed")),
    ])
    items = rows.join(vaults, ["chain_id", "vault"], "left_semi").groupBy("chain_id", "vault", "book", "item").agg(
        sum0(F.col("booked")).alias("booked"), sum0(F.col("moved")).alias("moved"), F.max("counts").alias("counts")
    )
    return items.where("counts").drop("counts")


def reconcile_vault_books(t: EventTables, out: str, policy: DataFrame | None = None) -> DataFrame:
    """Items, mismatches and totals of every vault's three books; zeros for a vault without items.

    The items whose two amounts differ are written to `out`/mismatches.
    """
    policy = policy if policy is not None else vault_policy(t)
    vaults = policy.select("chain_id", "vault").distinct()
    differs = ~F.col("booked").eqNullSafe(F.col("moved"))
    path = f"{out}/items"
    book_items(t, vaults).write.parquet(path)
    items = t.events.sparkSession.read.parquet(path)
    items.where(differs).write.parquet(f"{out}/mismatches")
    totals = items.groupBy("chain_id", "vault", "book").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(differs).alias("mismatches"),
        *(sum0(F.col(c)).alias(c) for c in ("booked", "moved")),
    )
    books = vaults.withColumn("book", F.explode(F.array(*map(F.lit, BOOKS))))
    none = F.col("items").isNull()
    return books.join(totals, ["chain_id", "vault", "book"], "left").select(
        "chain_id", "vault", "book", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("items", "mismatches")),
        *(F.when(none, F.lit(0)).otherwise(F.col(c)).cast(NUM_TYPE).alias(c) for c in ("booked", "moved")),
    )
