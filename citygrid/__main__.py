"""``python -m citygrid`` runs the command-line jobs (see :mod:`citygrid.jobs`)."""

import sys

from citygrid.jobs import main

sys.exit(main())
