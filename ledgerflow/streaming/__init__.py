"""Restartable Structured Streaming versions of the incremental loads.

Each stream reads landed files with ``trigger(availableNow=True)``, writes every row to a log and keeps
the current row of each key in the state store by an order-independent recency rule, so any batch
split, a restart or a replay converges to the batch result. There is no event-time watermark: late
corrections must be applied, not dropped.
"""
