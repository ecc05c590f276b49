"""Entry point for ``python -m vacancylens`` and ``spark-submit``."""

import sys

from vacancylens.cli import main

sys.exit(main())
