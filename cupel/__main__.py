"""CLI entry point. Run ``python -m cupel``, or pass this file to ``spark-submit``."""

from cupel.cli import main

if __name__ == "__main__":
    main()
