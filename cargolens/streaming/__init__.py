"""Structured Streaming jobs: the batch transforms run per micro-batch in ``foreachBatch``.

Every micro-batch writes its result to a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own output and
never duplicates it. Checkpoints record which input files were consumed.
"""
