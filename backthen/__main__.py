"""CLI entry point for `python -m backthen` and `spark-submit`."""

from backthen.cli import main

if __name__ == "__main__":
    main()
