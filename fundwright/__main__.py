"""Entry point for `python -m fundwright` and for `spark-submit`."""

import sys

from fundwright.cli import main

sys.exit(main())
