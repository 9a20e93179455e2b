"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive months late or be redelivered at any time, so no watermark could safely evict
keys from a state store. State is therefore kept in the partitioned tables themselves, and each
micro-batch reads only the partitions it affects. Every update is idempotent, and results do not
depend on arrival order, batch boundaries or restarts.

Each job returns its ``StreamingQuery``. By default it processes the available data and stops.
Given a trigger interval such as ``every="1 minute"``, it keeps running.
"""
