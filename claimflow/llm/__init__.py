"""Preparing text corpora for training language models.

Each module holds one operator over a DataFrame of documents, vectors or web
pages; ``queries`` applies them to the tables of a data folder.  Nothing
outside this package imports it.
"""
