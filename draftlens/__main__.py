import sys

from draftlens.cli import main

sys.exit(main())
