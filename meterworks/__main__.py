import sys

from meterworks.cli import main

sys.exit(main())
