"""CLI entry point for ``python -m takeup`` and ``spark-submit takeup/__main__.py``."""

import sys

from takeup.cli import main

if __name__ == "__main__":
    sys.exit(main())
