"""Batch ingestion jobs and the monitored end-to-end pipeline."""
