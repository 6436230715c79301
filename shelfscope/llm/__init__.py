"""Preparing text for training language models: cleaning, measuring and mixing documents.

Each module holds one operator with a general interface over DataFrames and a
thin job of ``(spark, folder)`` that applies it to a whole table. Nothing
outside this subpackage depends on it.
"""
