"""Entry point for ``python -m termtide`` and ``spark-submit``."""

import sys

from termtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
