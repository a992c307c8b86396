"""Entry point for ``python -m barloom.llm`` and spark-submit."""

import sys

from barloom.cli import main
from barloom.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
