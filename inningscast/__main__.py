"""CLI entry point for ``python -m inningscast`` and ``spark-submit``."""

from inningscast.cli import main

if __name__ == "__main__":
    main()
