"""CLI entry point: run ``python -m stepledger``, or pass this file to ``spark-submit``."""

from stepledger.cli import main

raise SystemExit(main())
