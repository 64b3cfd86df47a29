"""Command-line interface for corpus jobs: ``python -m barloom.llm JOB DATA_DIR [options]``."""

import sys
from functools import partial

from barloom import cli
from barloom.catalog import discover_jobs
from barloom.llm import jobs

main = partial(cli.main, jobs=discover_jobs(jobs))

if __name__ == "__main__":
    sys.exit(main())
