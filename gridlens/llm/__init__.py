"""Preparation of text and embedding corpora for model training.

Every module holds one operator on DataFrames and, at its end, the job that applies it to the
corpus tables under a root folder. Nothing outside this subpackage imports it.
"""
