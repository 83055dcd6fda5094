"""Entry point for ``python -m settlemill``. With ``spark-submit``, pass this file as the application."""

import sys

from settlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
