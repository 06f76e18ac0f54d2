"""CLI entry point for `python -m leadline` and `spark-submit`."""

from leadline.cli import main

if __name__ == "__main__":
    main()
