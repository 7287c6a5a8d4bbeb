"""CLI entry point for ``python -m caseloom`` and ``spark-submit``."""

from caseloom.cli import main

main()
