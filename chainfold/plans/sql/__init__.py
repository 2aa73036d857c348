"""Reference SQL (DuckDB dialect) for queries whose result plain SQL over the raw tables can state."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# query name -> reference SQL file
REFERENCE = {
    "normalize_chain_logs": "canonical_logs",
    "topic_coverage": "topic_coverage",
    "index_status": "index_status",
    "late_log_report": "late_log_report",
    "header_link_audit": "header_link_audit",
    "filter_contract_logs": "filter_contract_logs",
    "holder_balances": "holder_balances",
    "reorg_report": "reorg_report",
}
