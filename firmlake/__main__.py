"""CLI entry point for ``python -m firmlake`` and ``spark-submit``."""

from firmlake.cli import main

if __name__ == "__main__":
    main()
