"""CLI entry point for `python -m reviewmill` and `spark-submit reviewmill/__main__.py`."""

import sys

from reviewmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
