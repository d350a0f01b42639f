"""Entry point for ``python -m sunsift`` and ``spark-submit``."""

from sunsift.cli import main

raise SystemExit(main())
