"""The entry point for `python -m shelfscope` and `spark-submit`."""

import sys

from shelfscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
