"""Structured Streaming jobs over the movie message topic."""
