"""Entry point for ``python -m oreline``. This file can also be passed to ``spark-submit``."""

import sys

from oreline.cli import main

sys.exit(main())
