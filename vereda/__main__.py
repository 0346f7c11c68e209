"""Entry point for ``python -m vereda``."""

import sys

from vereda.cli import main

if __name__ == "__main__":
    sys.exit(main())
