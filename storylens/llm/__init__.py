"""Corpus preparation for language-model training: filtering, deduplication, privacy, mixing and packing.

Each module is one operator over a DataFrame of documents, vectors or pages.  ``queries`` holds the
ready-to-run ``(spark, root)`` forms.  Nothing outside this subpackage imports it.
"""
