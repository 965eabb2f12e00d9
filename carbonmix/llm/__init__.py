"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Each operator reads only its documented columns, usually an integer `doc_id` and a string `text`, so extra columns
never cause name collisions. Null text is treated as an empty string, and empty input produces an empty result.
"""
