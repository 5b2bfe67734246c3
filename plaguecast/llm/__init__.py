"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; :mod:`.queries` applies
them to the ``documents`` and ``labels`` tables of a folder.
"""
