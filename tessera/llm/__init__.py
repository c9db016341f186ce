"""Corpus preparation for language-model training: counting, encoding, de-duplication, filtering and mixing."""
