"""Entry point for ``python -m lowmark`` and ``spark-submit``."""

from lowmark.cli import main

if __name__ == "__main__":
    main()
