"""Column-level building blocks: hex handling, exact numerics, ids and fee maths."""
