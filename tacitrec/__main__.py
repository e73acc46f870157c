"""CLI entry point. Run ``python -m tacitrec``, or pass this file to ``spark-submit``."""

from tacitrec.cli import main

if __name__ == "__main__":
    main()
