"""chainfold: a Spark-native index and analytics layer for a cross-chain payment protocol.

Raw contract logs go in; typed event tables, entity views (vaults, fills,
settlements, intents, protocol totals), lookups, audits, cross-chain merges and
streaming state come out. Every stage is a DataFrame job, so the same code runs
on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
