"""Entry point for `python -m lendhouse` and spark-submit."""

import sys

from lendhouse.cli import main

sys.exit(main())
