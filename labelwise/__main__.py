import sys

from labelwise.cli import main

sys.exit(main())
