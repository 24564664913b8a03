"""CLI entry point for ``python -m kilocast`` and ``spark-submit``."""

import sys

from kilocast.cli import main

if __name__ == "__main__":
    sys.exit(main())
