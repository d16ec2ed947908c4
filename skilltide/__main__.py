"""CLI entry point. Run ``python -m skilltide`` or pass this file to ``spark-submit``."""

from skilltide.cli import main

if __name__ == "__main__":
    main()
