"""Pipeline monitoring: run durations, quality incidents, row counts and queue health."""
