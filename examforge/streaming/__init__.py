"""Structured Streaming jobs over the reply log and the document tree."""
