"""Continuous ingest and incremental maintenance of the reports' inputs.

Streams read the input folders with the declared schemas (file source, so
offsets live in the checkpoint) and write through ``foreachBatch`` sinks that
are idempotent per batch id: a batch replayed after a failure overwrites its
own output folder instead of appending twice.
"""
