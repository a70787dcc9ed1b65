"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame or files out) and one function of ``(spark, root)`` that applies it
to the corpus tables under ``root``.
"""
