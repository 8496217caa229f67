"""CLI entry point for ``python -m finecast`` and ``spark-submit``."""

import sys

from finecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
