import sys

from slotwright.cli import main

sys.exit(main())
