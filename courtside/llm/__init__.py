"""Operators that turn a raw document corpus into model training data."""
