"""Preparing text corpora for language-model training.

Each module holds one operator: host-level quality rules, near-duplicate
joins, benchmark decontamination, sequence packing, token files, license
recognition, language identification, pseudonyms for personal data, WARC
archives and language-model scoring. ``jobs`` applies them to a folder of
tables. Nothing outside this package depends on it.
"""
