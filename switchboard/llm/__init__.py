"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables ``documents``, ``labels`` and ``pages`` of a folder.
"""
