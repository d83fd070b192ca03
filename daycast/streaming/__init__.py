"""Structured Streaming jobs. Each processes all available input, then stops and returns its output table.

Arbitrarily late data is accepted, so a watermark cannot bound the state store. Per-row state is therefore kept in
primary-key tables, from which each micro-batch reads only the affected days. Every write is an idempotent upsert
with order-independent conflict resolution, so arrival order, batch sizes and restarts never change a result.
"""
