"""Streaming queries that keep a store's tables up to date.

Rows can arrive days late and more than once, and none may be dropped, so these queries use no
watermark. They also avoid unbounded executor state by using the stored tables as their state.
Each micro-batch is merged in one transaction that recomputes only the affected keys and rewrites
only their partitions. Every merge is idempotent and order-independent, so restarts, replayed
batches and late-arriving rows are all safe.
"""
