"""Structured Streaming versions of the intake, unwrap, run-log and upsert jobs.

Every query keeps its progress in a checkpoint folder and writes either to a
file sink (exactly once) or, through ``foreachBatch``, to versioned
snapshots that record the last micro-batch they include: a replayed batch
after a restart is recognised and skipped, so nothing is lost or applied
twice.
"""
