"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any other
columns): cleaning by lines, near-duplicate search, removal of repeated passages, benchmark
decontamination, personal data, weakly labelled quality models, mixing, sharding and archives.
"""
