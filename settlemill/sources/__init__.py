"""Readers for landed files and stored tables. Types are always declared, never inferred from the data."""
