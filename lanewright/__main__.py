"""CLI entry point for ``python -m lanewright`` and ``spark-submit``."""

from lanewright.cli import main

if __name__ == "__main__":
    main()
