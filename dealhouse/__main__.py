"""CLI entry point for ``python -m dealhouse`` and ``spark-submit``."""

from dealhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
