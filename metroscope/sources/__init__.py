"""Readers for the raw study tables, validation and typed storage."""
