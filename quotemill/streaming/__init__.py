"""Structured Streaming jobs that incrementally maintain output tables.

Polls can arrive days late and none may be dropped, so watermarks cannot be used to expire state.
The jobs therefore keep their state in Parquet tables, and each micro-batch writes only the rows
that it inserts, updates or deletes. Batches are idempotent: replaying one writes nothing, so a job
can be restarted safely at any point.
"""
