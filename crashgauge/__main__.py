"""CLI entry point for ``python -m crashgauge`` and spark-submit."""

from crashgauge.cli import main

if __name__ == "__main__":
    main()
