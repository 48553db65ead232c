"""Cartilha: Spark jobs that track a child-literacy indicator against its yearly targets."""

__version__ = "0.1.0"
