"""Operators for preparing text, vector and web-page tables as language-model training data."""
