"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or pages, with its
own general interface; ``queries`` applies them to a folder of tables.
"""
