"""CLI entry point for ``python -m spendstrata`` and ``spark-submit``."""

import sys

from spendstrata.cli import main

sys.exit(main())
