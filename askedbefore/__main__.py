"""CLI entry point for ``python -m askedbefore`` and ``spark-submit``."""

from askedbefore.cli import main

if __name__ == "__main__":
    main()
