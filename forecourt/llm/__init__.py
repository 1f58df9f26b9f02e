"""Operators that prepare training text for language models.

Each module holds one operator over DataFrames: packing, secret scans, main
text of web pages, near-duplicates, vector search, personal data, byte-level
BPE, web archives, a language-model quality filter and adaptive quality rules.
`jobs` applies them to the tables of a data set folder.
"""
