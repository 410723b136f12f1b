"""CLI entry point for ``python -m claimdesk`` and ``spark-submit``."""

import sys

from claimdesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
