"""CLI entry point. Run with ``python -m skyweave`` or pass this file to ``spark-submit``."""

import sys

from skyweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
