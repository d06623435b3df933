"""Operators that prepare documents as training data for language models.

Each module holds one operator with a general interface on any DataFrame and a
query function of (spark, tables folder) that applies it to a whole table.
"""
