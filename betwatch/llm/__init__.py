"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames of any columns, reads only the id and text
columns it is told to, and returns a new DataFrame. ``jobs`` applies them with
production parameters to the tables of one folder.
"""
