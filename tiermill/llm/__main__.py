"""Run a corpus job: ``python -m tiermill.llm JOB --data-dir FOLDER``."""

import sys

from tiermill.cli import main
from tiermill.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
