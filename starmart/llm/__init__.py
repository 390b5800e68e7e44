"""Preparing a text corpus for training: filtering, deduplication, search and tokenization.

The operators take DataFrames with a long ``doc_id`` and a string ``text``, unless they say
otherwise. One that adds columns keeps every input row, repeats included, and replaces any input
column of the same name. An empty input gives an empty result.
"""
