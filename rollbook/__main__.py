"""CLI entry point for both ``python -m rollbook`` and ``spark-submit``."""

from rollbook.cli import main

if __name__ == "__main__":
    main()
