"""CLI entry point for ``python -m restock`` and ``spark-submit``."""

from restock.cli import main

if __name__ == "__main__":
    main()
