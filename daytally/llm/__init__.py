"""Preparing text, page and vector corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to a folder of tables.
"""
