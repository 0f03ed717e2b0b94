"""Entry point for ``python -m reelstats`` and ``spark-submit``."""

from reelstats.cli import main

main()
