"""Structured Streaming jobs: the feed upsert, the box-score rollup, day totals, report parsing and player status.

Each job reads a landed table as a file stream and handles micro-batches with ``foreachBatch``. A batch adds
only what it changed to the job's sink. Which change is the newest follows from the rows themselves, never from
batch numbers, so a stopped job may repeat a batch, and a new checkpoint may be used with an old sink.
"""
