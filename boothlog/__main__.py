import sys

from boothlog.cli import main

sys.exit(main())
