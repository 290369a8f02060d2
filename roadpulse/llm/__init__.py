"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, pages or vectors and
takes DataFrames and parameters; :mod:`roadpulse.llm.jobs` applies them to a
folder of tables.
"""
