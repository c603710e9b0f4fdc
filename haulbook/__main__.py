"""CLI entry point for ``python -m haulbook`` or ``spark-submit``."""

from haulbook.cli import main

if __name__ == "__main__":
    main()
