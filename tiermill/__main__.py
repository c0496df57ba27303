"""Entry point for ``python -m tiermill`` and ``spark-submit``."""

import sys

from tiermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
