"""Command-line entry point."""

import sys

from tarmac.cli import main

if __name__ == "__main__":
    sys.exit(main())
