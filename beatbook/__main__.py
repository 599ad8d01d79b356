"""Entry point for ``python -m beatbook`` and ``spark-submit``."""

from beatbook.cli import main

raise SystemExit(main())
