"""Entry point for ``python -m larderwatch`` and ``spark-submit``."""

import sys

from larderwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
