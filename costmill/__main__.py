import sys

from costmill.cli import main

sys.exit(main())
