"""Preparing text corpora for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions: near-duplicate search over
fingerprints, lines and embeddings, URL rules, benchmark decontamination, toxicity scoring,
token counting and storage, language-model scoring, and mixing of sources.  ``jobs`` applies
them to a folder of tables.
"""
