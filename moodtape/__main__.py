"""CLI entry point for ``python -m`` and ``spark-submit``."""

from moodtape.cli import main

if __name__ == "__main__":
    main()
