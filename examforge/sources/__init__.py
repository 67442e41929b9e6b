"""Readers for the bank's tables and the document tree."""
