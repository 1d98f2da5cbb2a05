"""Operators that prepare text corpora, pages and vectors for language-model training."""
