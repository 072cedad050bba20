"""CLI entry point for ``python -m shelfgap`` and ``spark-submit``."""

from shelfgap.cli import main

main()
