"""Structured Streaming jobs over arriving touches, payments and subscription changes."""
