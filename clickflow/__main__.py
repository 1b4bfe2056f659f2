"""Entry point for ``python -m clickflow`` and for ``spark-submit``."""

from clickflow.cli import main

if __name__ == "__main__":
    main()
