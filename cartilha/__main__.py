"""CLI entry point: run ``python -m cartilha``, or pass this file to ``spark-submit``."""

import sys

from cartilha.cli import main

if __name__ == "__main__":
    sys.exit(main())
