"""Entry point for spark-submit. Accepts the same arguments as `python -m meterworks`."""

import sys

from meterworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
