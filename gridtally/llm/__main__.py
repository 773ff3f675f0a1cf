"""``python -m gridtally.llm``: the library's command line, for the corpus jobs."""

import sys

from gridtally import catalog, cli
from gridtally.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(jobs=catalog.discover_jobs(jobs)))
