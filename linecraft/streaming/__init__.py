"""Structured Streaming jobs.

Every transformation here also accepts a batch DataFrame, so a stream's final
result can be checked against the same logic run over the whole input.
Sinks are exactly-once: file sinks through Spark's commit log, and
``foreachBatch`` sinks by overwriting only the output of their batch id.
"""
