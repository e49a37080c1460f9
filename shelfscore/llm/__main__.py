"""Entry point for ``python -m shelfscore.llm`` and for ``spark-submit``."""

import sys

from shelfscore.llm.jobs import main

if __name__ == "__main__":
    sys.exit(main())
