"""Run one corpus job from the command line or ``spark-submit``."""

import sys

from gapfold.cli import discover_jobs, main
from gapfold.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
