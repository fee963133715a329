"""CLI entry point for ``python -m starmart`` and ``spark-submit``."""

from starmart.cli import main

main()
