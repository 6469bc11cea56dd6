import sys

from morrowcast.cli import main

sys.exit(main())
