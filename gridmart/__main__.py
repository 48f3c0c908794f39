"""CLI entry point for ``python -m gridmart`` and ``spark-submit``."""

import sys

from gridmart.cli import main

sys.exit(main())
