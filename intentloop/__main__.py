"""Entry point for `python -m intentloop` and `spark-submit`."""

import sys

from intentloop.cli import main

if __name__ == "__main__":
    sys.exit(main())
