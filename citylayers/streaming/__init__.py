"""Structured Streaming jobs: requests and status updates as they land.

Every stream keeps its progress in a checkpoint folder and writes through a sink that is
idempotent per micro-batch: either Spark's file sink (exactly once through its commit
log) or a ``foreachBatch`` writer that replaces the output of its own batch id.  A batch
replayed after a restart therefore overwrites what it wrote before instead of adding rows.
Aggregates emitted in update mode only ever grow (counts) or move forward (latest
update), so the current value of a key is the largest one written for it.
"""
