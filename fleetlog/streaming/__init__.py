"""Structured Streaming jobs: the batch plans applied per micro-batch.

Every job writes through ``foreachBatch`` with a batch id derived from the
epoch, so a micro-batch that Spark re-runs after a failure (its data written,
its progress not yet recorded) rewrites the same staging and rejects folders
and leaves the tables unchanged.  State lives in the output tables, so an existing
table seeds a stream and no lateness limit is needed; only the live board, which
starts from nothing, keeps its one row per device in the streaming state store.
"""
