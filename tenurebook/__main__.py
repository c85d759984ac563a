"""CLI entry point for ``python -m tenurebook`` and ``spark-submit``."""

from tenurebook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
