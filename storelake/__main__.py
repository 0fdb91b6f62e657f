"""The entry point for ``python -m storelake`` and ``spark-submit``."""

from storelake.cli import main

if __name__ == "__main__":
    main()
