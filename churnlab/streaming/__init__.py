"""Structured Streaming jobs: incremental loads, keyed upserts, scoring and running metrics.

Every job reads a folder (or glob) of Parquet files as a stream, keeps its
progress in a checkpoint folder next to its output, and can be stopped and
restarted at any point: a restarted job resumes from the last committed
micro-batch, and each batch writes its output idempotently (a retried batch
overwrites exactly what it wrote before).
"""
