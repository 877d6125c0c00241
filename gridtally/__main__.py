"""CLI entry point. Run with ``python -m gridtally``, or pass this file to ``spark-submit``."""

import sys

from gridtally.cli import main

sys.exit(main())
