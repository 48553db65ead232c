"""Definitions and rebuild jobs for the silver and gold tables."""
