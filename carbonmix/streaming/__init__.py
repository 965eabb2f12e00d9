"""Structured Streaming jobs.

These jobs accept arbitrarily late data, so none uses a watermark. Recent per-area state is kept in Spark's state
store. All other state is persisted in tables, from which each micro-batch reads only the part it can affect.
"""
