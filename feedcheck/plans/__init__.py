"""Batch jobs that modify a store: backfills, repairs, file ingestion and maintenance."""
