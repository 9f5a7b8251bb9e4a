"""Structured Streaming versions of the daily rollup, counts, checkpoints and ingest.

Every stream writes through ``foreachBatch`` into tables whose folders are
keyed by the micro-batch id, so a micro-batch replayed after a failure
overwrites its own output instead of adding it twice.
"""
