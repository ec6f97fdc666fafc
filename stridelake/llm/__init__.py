"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and next to it the
query that applies the operator to a folder's ``documents`` table. Intermediate
tables are written below ``spark.checkpoint.dir``, so a lost executor costs only the
tasks it was running.
"""
