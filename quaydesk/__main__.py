"""CLI entry point for ``python -m quaydesk`` and ``spark-submit``."""

from quaydesk.cli import main

if __name__ == "__main__":
    main()
