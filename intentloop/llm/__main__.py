"""Entry point for the corpus jobs: `python -m intentloop.llm <job> <source>`."""

import sys

from intentloop import cli
from intentloop.llm import queries

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.get_module_jobs(queries)))
