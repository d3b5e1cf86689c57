"""``python -m crashlens config.json [--all]``: run configured analyses."""

import sys

from crashlens.plans.jobs import main

sys.exit(main())
