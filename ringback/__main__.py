"""CLI entry point for ``python -m ringback`` and spark-submit."""

import sys

from ringback.cli import main

if __name__ == "__main__":
    sys.exit(main())
