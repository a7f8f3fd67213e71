"""Entry point for ``python -m starforge`` and ``spark-submit starforge/__main__.py``."""

import sys

from starforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
