"""CLI entry point for ``python -m pacekeeper`` and ``spark-submit``."""

import sys

from pacekeeper.cli import main

if __name__ == "__main__":
    sys.exit(main())
