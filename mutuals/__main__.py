import sys

from mutuals.cli import main

sys.exit(main())
