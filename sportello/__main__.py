"""Entry point for ``python -m sportello`` and for ``spark-submit``."""

from sportello.cli import main

if __name__ == "__main__":
    main()
