"""Command-line entry point: run ``python -m ridgecast --help``, or pass this file to ``spark-submit``."""

import sys

from ridgecast.cli import main

sys.exit(main())
