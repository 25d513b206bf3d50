import sys

from hearthcast.cli import main

sys.exit(main())
