"""Operators that prepare text corpora for training language models.

Each module holds one operator and works on any table of documents with an
integer id and a text column. ``queries`` applies them to a folder of tables.
"""
