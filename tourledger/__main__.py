"""CLI entry point. Run with `python -m tourledger`, or pass this file to spark-submit."""

import sys

from tourledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
