"""Run a job with `python -m ledgerspark`."""

import sys

from ledgerspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
