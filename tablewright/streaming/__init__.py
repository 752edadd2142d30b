"""Structured Streaming jobs that incrementally update warehouse tables.

Functions that take a stream and a warehouse start a streaming query. Its checkpoint is stored in the
warehouse next to its tables, so a restart resumes without losing or double-counting rows. By default
the query processes the available data and stops; with ``every``, it keeps running at that trigger interval.
Functions that take ``(spark, data_dir)`` stream one source table to completion and return the result.
"""
