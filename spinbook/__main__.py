import sys

from spinbook.cli import main

sys.exit(main())
