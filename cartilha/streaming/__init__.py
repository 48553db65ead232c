"""Structured Streaming jobs that consume the queue of rate updates.

No job uses a watermark, so late updates are never dropped. Results are independent of micro-batch
boundaries, message order and restarts. A job that needs a municipality directory or targets reads
them from the lake for each micro-batch, unless ``tables`` supplies another source.
"""
