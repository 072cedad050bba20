"""Runs the corpus commands, as ``python -m shelfgap.llm`` or as a ``spark-submit`` script."""

from shelfgap.llm.cli import main

main()
