"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents: deduplication, filters,
tokenisation, fingerprints and sharding. :mod:`quotelab.llm.jobs` applies them to
a folder of tables. Nothing outside this package depends on it.

Operators read the id and text columns they are told to use and ignore every
other column, so extra columns never clash with theirs.
"""
