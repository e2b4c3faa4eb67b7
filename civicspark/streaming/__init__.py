"""Structured Streaming versions of the coverage and epidemic jobs.

Each job reads an append-only table as a file stream, keeps its running state in Spark's state
store (saved in the checkpoint folder with the source offsets). Jobs whose batches touch keys all
over the table republish the whole state per batch in one atomic swap; the revision job, whose
late rows cluster in recent months, merges only the keys a batch changed into the months they
fall in. A stopped job restarted on the same checkpoint
resumes after the last committed batch; merging is idempotent, so a batch replayed after a crash
changes nothing and no row is lost or applied twice.
"""
