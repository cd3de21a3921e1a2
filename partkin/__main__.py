"""CLI entry point for ``python -m partkin`` and ``spark-submit``."""

import sys

from partkin.cli import main

if __name__ == "__main__":
    sys.exit(main())
