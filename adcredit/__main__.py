"""`python -m adcredit REPORT --tables DIR --out PATH`: see adcredit.cli."""

import sys

from adcredit.cli import main

if __name__ == "__main__":
    sys.exit(main())
