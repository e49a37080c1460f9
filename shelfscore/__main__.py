"""Entry point for ``python -m shelfscore`` and for ``spark-submit``."""

import sys

from shelfscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
