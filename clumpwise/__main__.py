"""Entry point for ``python -m clumpwise`` and ``spark-submit``."""

from clumpwise.cli import main

if __name__ == "__main__":
    main()
