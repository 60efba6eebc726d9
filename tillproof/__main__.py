import sys

from tillproof.cli import main

sys.exit(main())
