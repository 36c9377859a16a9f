"""Operators that turn a text corpus into language model training data. No other part of the library depends on them."""
