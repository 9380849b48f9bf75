"""Preparation of text corpora for language-model training.

Operators take and return DataFrames.  A document table has the columns
doc_id (long), text, source and any others; see each module for what null,
empty and repeated rows give.
"""
