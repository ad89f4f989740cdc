"""CLI entry point for ``python -m strandline`` and ``spark-submit``."""

import sys

from strandline.cli import main

sys.exit(main())
