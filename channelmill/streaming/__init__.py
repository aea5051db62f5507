"""Structured Streaming jobs that consume table writes as they are committed.

Each job returns an unstarted `DataStreamWriter`: start it with a trigger to run continuously, or
`drain` it to process the available input and stop. Spark may reprocess a micro-batch after a
restart, so every write in this package is idempotent.
"""
