"""Lightweight models trained on the tables. Each is fitted with Spark aggregations and is deterministic."""
