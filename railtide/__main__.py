"""CLI entry point. Run with ``python -m railtide``, or pass this file to spark-submit."""

from railtide.cli import main

main()
