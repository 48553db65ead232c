"""Forecasts, risk scores and profiles of municipalities."""
