"""Structured Streaming jobs over the raw changeset feed."""
