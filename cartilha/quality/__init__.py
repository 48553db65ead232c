"""Data quality rules, and audit reports for investigating failed checks."""
