"""Structured Streaming jobs over uploaded lines and the live review feed.

Each job keeps its tables and checkpoint under one directory and resumes from there on restart, with exactly-once
semantics. ``start`` accepts any streaming DataFrame with the input table's columns; ``read`` returns the result.
"""
