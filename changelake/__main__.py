"""CLI entry point for ``python -m changelake`` and ``spark-submit changelake/__main__.py``."""

from changelake.cli import main

main()
