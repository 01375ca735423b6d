"""Structured Streaming jobs: incremental upsert, histogram and page ingest.

All three keep their progress in a checkpoint folder, so a stopped job resumes
where it left off: offsets are committed only after a micro-batch's output is
written, and each output write is idempotent per batch.
"""
