"""CLI entry point for `python -m adprism` and spark-submit."""

from adprism.cli import main

if __name__ == "__main__":
    main()
