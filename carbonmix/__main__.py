"""Entry point for `python -m carbonmix` and `spark-submit`."""

import sys

from carbonmix.cli import main

if __name__ == "__main__":
    sys.exit(main())
