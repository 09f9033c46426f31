"""Entry point for ``python -m kithgraph``. This file can also be passed to ``spark-submit``."""

import sys

from kithgraph.cli import main

sys.exit(main())
