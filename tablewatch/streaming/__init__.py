"""Structured Streaming forms of the quality and engagement operators."""
