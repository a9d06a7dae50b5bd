"""Corpus preparation for language-model training: extraction, filtering, de-duplication,
privacy, mixing, tokenisation and search over documents, web pages and embeddings.

Every operator takes DataFrames and column names and returns a DataFrame with its own columns;
nothing outside this package imports it.
"""
