"""Idempotent sinks: a rerun, even after an interruption, produces the same tables as a single successful run."""
