import sys

from cohortwise.cli import main

sys.exit(main())
