"""Prepare text corpora for language-model training: cleaning, deduplication, scoring and packing.

Unless documented otherwise, operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others,
regardless of name. Per-document operators return one row per input row, including rows with null or duplicate
ids. Operators that compare documents drop rows with a null id and deduplicate the rest by id.
"""
