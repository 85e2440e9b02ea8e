"""CLI entry point: python -m tallyhouse JOB SOURCE_DIR [options]."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
