"""CLI entry point for running the corpus operators with ``python -m quaydesk.llm`` or ``spark-submit``."""

from quaydesk.llm.cli import main

if __name__ == "__main__":
    main()
