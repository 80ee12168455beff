"""Structured Streaming jobs: ingest and score rows as they arrive, exactly once across restarts.

Every job follows one pattern. A file stream is deduplicated on its key with
streaming ``dropDuplicates`` (the seen keys live in the checkpointed state
store), and ``foreachBatch`` writes each micro-batch into its own
``batch_id=N`` partition with overwrite. A batch replayed after a failure
rewrites the same partition with the same rows, so output is exactly once.
"""
