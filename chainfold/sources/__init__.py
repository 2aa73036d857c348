"""Inputs and storage: the raw log feed, the manifest and ABI catalogue, and the event store."""
