"""Operators that turn a large text corpus into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Each operator reads only its documented columns,
so additional columns may have any name. Intermediate results are written to the folder set by ``spark.checkpoint.dir``.

Nothing else in fairstars depends on this package.
"""
