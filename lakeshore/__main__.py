"""``python -m lakeshore``: see ``lakeshore.cli``."""

import sys

from lakeshore.cli import main

sys.exit(main())
