"""CLI entry point. Run ``python -m fixlake`` or pass this file to ``spark-submit``."""

import sys

from fixlake.cli import main

sys.exit(main())
