"""CLI entry point for `python -m winledger` and `spark-submit`."""

from winledger.cli import main

if __name__ == "__main__":
    main()
