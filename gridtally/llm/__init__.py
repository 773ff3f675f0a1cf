"""Corpus preparation for language model training: extraction, filtering, deduplication, search and packing.

Operators take and return DataFrames, and :mod:`gridtally.llm.jobs` runs each on a directory of tables. Operators
read only their documented columns, so other columns can have any name.
"""
