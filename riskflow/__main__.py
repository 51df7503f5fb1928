"""Entry point for ``python -m riskflow`` and for spark-submit."""

import sys

from riskflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
