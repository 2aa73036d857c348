"""Query plans: the index build, the entity views, lookups, audits and reports."""
