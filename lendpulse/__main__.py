"""Entry point for `python -m lendpulse` and for `spark-submit`."""

import sys

from lendpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
