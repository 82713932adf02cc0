"""Operators that turn a crawled corpus into training data, one module each."""
