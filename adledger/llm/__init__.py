"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames; ``queries`` applies them
with production settings to a folder of tables. Nothing outside this
subpackage imports it.
"""
