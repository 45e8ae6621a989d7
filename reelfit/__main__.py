"""CLI entry point for `python -m reelfit` and `spark-submit reelfit/__main__.py`."""

from reelfit.cli import main

main()
