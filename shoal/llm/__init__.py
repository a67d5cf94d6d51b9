"""Operators that prepare text corpora and embeddings for training large language models."""
