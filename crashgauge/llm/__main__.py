"""Corpus CLI entry point for ``python -m crashgauge.llm``."""

from crashgauge.llm.cli import main

if __name__ == "__main__":
    main()
