"""CLI entry point. Run it with `python -m adlens`, or pass this file to `spark-submit`."""

from adlens.cli import main

if __name__ == "__main__":
    main()
