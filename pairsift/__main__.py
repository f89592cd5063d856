"""Entry point for `python -m pairsift`."""

from pairsift.cli import main

raise SystemExit(main())
