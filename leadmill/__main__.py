"""Entry point for ``python -m leadmill`` and ``spark-submit``."""

import sys

from leadmill.cli import main

sys.exit(main())
