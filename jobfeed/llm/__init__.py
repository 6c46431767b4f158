"""Preparing text corpora for training: filters, duplicate detection, extraction and packing.

Every operator takes DataFrames and returns a DataFrame.  Extra columns are
passed on, but for those whose names start with an underscore, which are dropped.  ``queries`` applies
each to a whole table; ``corpus_pipeline`` at the top of the repository chains
five of them over documents.
"""
