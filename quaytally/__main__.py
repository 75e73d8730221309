"""CLI entry point. Run `python -m quaytally`, or pass this file to spark-submit."""

from quaytally.cli import main

if __name__ == "__main__":
    main()
