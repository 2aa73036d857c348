"""Row-level operators of the index: validation, routing, discovery and decoding."""
