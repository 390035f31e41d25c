"""Structured Streaming jobs over the change feed, payments and booking requests."""
