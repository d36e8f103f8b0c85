"""Structured Streaming jobs that incrementally update stored tables.

An export may contain new or duplicate plays of any age, so no job sets a watermark: late rows are
never dropped, and results don't depend on arrival order or batch boundaries. The ``sql`` folder
holds a DuckDB reference query for each final table, which the tests compare the results against.
"""
