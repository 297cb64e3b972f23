"""Entry point for ``python -m fundsight`` and spark-submit."""

import sys

from fundsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
