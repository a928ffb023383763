"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents or web pages; ``queries`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""
