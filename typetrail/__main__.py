"""Entry point for ``python -m typetrail`` and ``spark-submit``."""

import sys

from typetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
