"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to
the corpus tables of a folder.  Nothing outside this package imports it.
"""
