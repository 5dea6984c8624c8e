import sys

from seatkeeper.cli import main

sys.exit(main())
