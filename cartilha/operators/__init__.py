"""Reusable DataFrame operators that take column names and perform no table I/O."""
