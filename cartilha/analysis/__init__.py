"""Analyses of targets, trends and pupil records."""
