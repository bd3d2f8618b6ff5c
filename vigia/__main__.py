"""Entry point for `python -m vigia` and `spark-submit`."""

import sys

from vigia.cli import main

if __name__ == "__main__":
    sys.exit(main())
