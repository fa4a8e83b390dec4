"""Structured Streaming jobs: files arriving in a folder are processed in micro-batches.

Every job keeps its progress in a checkpoint folder, so a restart after a stop resumes from
the last committed batch: nothing is lost and nothing is counted twice. Sinks only ever add
files: Spark's file sink (exactly-once through its commit log), or a ``foreachBatch`` writer
that appends the changed groups per batch id, which readers resolve to each group's latest row.
"""
