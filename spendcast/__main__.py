"""CLI entry point: run ``python -m spendcast --help``, or pass this file to spark-submit."""

from spendcast.cli import main

if __name__ == "__main__":
    main()
