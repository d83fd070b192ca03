"""CLI entry point for ``python -m daycast`` and ``spark-submit``."""

from daycast.cli import main

if __name__ == "__main__":
    main()
