"""Operators that prepare text, conversation and embedding tables for language-model training."""
