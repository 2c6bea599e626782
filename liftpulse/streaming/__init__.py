"""Structured Streaming forms of the ingest, state and alert jobs.

Landed tables are read with ``readStream`` and their declared schemas; each
micro-batch runs the same operators as the batch jobs inside ``foreachBatch``
and writes an idempotent, batch-numbered slice of its sink below the shared
checkpoint folder.  A replayed batch overwrites its own slice, so a stop and
restart from the checkpoint neither loses nor duplicates rows, and the tables
read back equal one batch run.
"""
