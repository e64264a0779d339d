"""CLI entry point for ``python -m lullwatch`` and ``spark-submit``."""

from lullwatch.cli import main

if __name__ == "__main__":
    main()
