"""``python -m cdrlake``: run a batch job from the command line."""

import sys

from cdrlake.cli import main

sys.exit(main())
