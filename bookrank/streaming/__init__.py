"""Structured Streaming jobs over the rating change feed and the rating stream.

Each job is a streaming query with its own checkpoint (source offsets and
aggregation state) and an idempotent sink written per micro-batch with
``foreachBatch``: a batch's output goes to a folder named by its batch id
and is overwritten if the batch is replayed after a failure, so a restart
never counts a change twice. The current result is read from the sink.
"""
