"""Command-line entry point for ``python -m docklake`` and ``spark-submit``."""

from docklake.cli import main

if __name__ == "__main__":
    main()
